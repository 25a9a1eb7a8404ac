"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

import csv
import io
import math
from contextlib import suppress
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from gridwear.functions import csv_line, numbers, text, time


@pytest.fixture(scope="module")
def evaluate(frame):
    def evaluate(expression, values, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return evaluate


def test_parse_timestamp_accepts_only_day_first_and_iso_formats(evaluate):
    cases = {
        "1.2.2021 16:59": datetime(2021, 2, 1, 16, 59),
        "07-01-2024 21:17:45": datetime(2024, 1, 7, 21, 17, 45),
        "\t01/02/2021\xa0": datetime(2021, 2, 1),
        "2021-2-1 4:3:2": datetime(2021, 2, 1, 4, 3, 2),
        "14.3.2021 2:30": datetime(2021, 3, 14, 2, 30),
        **dict.fromkeys(
            ["31.02.2021", "1.2-2021", "2021.02.01", "1.1.0000", "1.2.2021 6", "", None]
        ),
    }
    assert evaluate(time.parse_timestamp, cases) == list(cases.values())


def test_parse_timestamp_matches_strptime(evaluate):
    date_formats = ["%d.%m.%Y", "%d-%m-%Y", "%d/%m/%Y", "%Y-%m-%d"]
    formats = [
        date_fmt + time_fmt
        for date_fmt, time_fmt in product(date_formats, ["", " %H:%M", " %H:%M:%S"])
    ]
    days_or_years = ["0", "1", "29", "31", "031", "0099", "1900", "2000"]
    months = ["00", "2", "12", "13"]
    times = [
        "",
        " 0:0",
        " 23:59:59",
        " 24:00",
        " 1:60",
        " 1:1:60",
        " 1:1:",
        "T1:1",
        " 1:1Z",
    ]
    texts = [
        "".join(parts)
        for parts in product(days_or_years, ".-/", months, ".-", days_or_years, times)
    ]

    def parse_with_strptime(value):
        for fmt in formats:
            with suppress(ValueError):
                return datetime.strptime(value, fmt)

    assert evaluate(time.parse_timestamp, texts) == [
        parse_with_strptime(value) for value in texts
    ]


def test_days_between_floors_elapsed_time(evaluate):
    start = time.timestamp_ntz_lit(datetime(2021, 3, 13, 23))
    ends = [
        datetime(2021, 3, 14, 1),
        datetime(2021, 3, 13, 22),
        datetime(2021, 3, 14, 23),
        None,
    ]
    assert evaluate(
        lambda end: time.days_between(start, end), ends, "timestamp_ntz"
    ) == [0, -1, 1, None]


def test_parse_number_accepts_only_decimal_literals(evaluate):
    cases = {
        "5400E3": 5.4e6,
        " -.5\xa0": -0.5,
        "5.": 5.0,
        **dict.fromkeys(["12,5", "NaN", "1d", ""]),
    }
    assert evaluate(text.parse_number, cases) == list(cases.values())


def test_ids_and_asset_types_are_normalized(evaluate):
    assert evaluate(text.normalize_id, ["\tCBS007\xa0", "ŞI", " ", None]) == [
        "cbs007",
        "şi",
        None,
        None,
    ]
    types = ["Hat  Arızaları ", "Hat Ariza", "Hat arızaları", " "]
    assert evaluate(text.clean_asset_type, types) == [
        "Hat",
        "Hat",
        "Hat arızaları",
        None,
    ]


def test_lenient_and_strict_voltage_parsing(evaluate):
    texts = ["34,5 kV", "400 V", "34.5/0.4 kV", "0.4 kV", "31.5 KV", "OG"]
    assert evaluate(text.parse_voltage_lenient, texts) == [
        34,
        400,
        34.5,
        0.4,
        31.5,
        None,
    ]
    assert evaluate(text.parse_voltage_strict, texts) == [
        None,
        None,
        None,
        0.4,
        None,
        None,
    ]


def test_clipping_and_binning_handle_nulls(evaluate):
    values = [0.5, 1.0, 2.0, 9.0, None]
    assert evaluate(lambda v: numbers.clip(v, 1, 2), values, "double") == [
        1,
        1,
        2,
        2,
        None,
    ]
    by_lower = evaluate(
        lambda v: numbers.bin_by_lower_bounds(v, {"b": 2, "a": 1}, "-"),
        values,
        "double",
    )
    by_upper = evaluate(
        lambda v: numbers.bin_by_upper_bounds(v, {"a": 1, "b": 2}, "c"),
        values,
        "double",
    )
    assert (by_lower, by_upper) == (
        ["-", "a", "b", "b", "-"],
        ["a", "a", "b", "c", None],
    )
    assert evaluate(numbers.finite_or_null, [math.nan, -math.inf, 1.0], "double") == [
        None,
        None,
        1,
    ]


def test_poisson_tail_probabilities(evaluate):
    tail_probs = evaluate(
        lambda mean: numbers.poisson_upper_tail(mean, 4), [1.0, 4.0], "double"
    )
    assert tail_probs == pytest.approx([0.018988, 0.566530], abs=1e-6)
    p_values = evaluate(
        lambda n: numbers.poisson_p_value(n, 1.5), [0, 4, 5, 10**12], "bigint"
    )
    assert p_values == [1, 0.065642454, 0.018575936, 0]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text(',"\\ aş🔧\n'), min_size=2), min_size=10, max_size=30))
def test_split_fields_round_trips_csv_writer_output(evaluate, records):
    def to_csv_line(record):
        csv.writer(line := io.StringIO()).writerow(record)
        return line.getvalue().removesuffix("\r\n")

    def parse_csv_line(line):
        return transform(csv_line.split_fields(line), csv_line.unquote)

    assert evaluate(parse_csv_line, map(to_csv_line, records)) == records
