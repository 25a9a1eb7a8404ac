"""Cleaning, validation and rollup tests on synthetic rows with hand-calculated expected results."""

import math
from datetime import datetime

import pytest

from gridwear.operators import assets, cleaning, validation
from gridwear.sources import schemas

INSTALLED, START = "1.1.2020", "1.2.2021 6:00"
# (asset_id, installed_at, ended_at, duration_raw, expected outcome). All faults start at START.
FAULTS = [
    (" A ", INSTALLED, "1.2.2021 6:30", "30", "kept"),
    ("a", INSTALLED, "2021-02-01 06:45:00", "40", "kept"),
    ("b", START, "01/02/2021 06:50", "50.0", "kept"),
    (" ", None, None, None, "missing_id"),
    ("c", "31.02.2020", "1.2.2021 6:30", "30", "incomplete"),
    ("c", INSTALLED, "1.2.2021 6:30", "yok", "incomplete"),
    ("c", INSTALLED, "2021-02-01 06:45:01", "40", "duration_mismatch"),
    (
        "c",
        "1.1.2022",
        "1.2.2021 5:00",
        "60",
        "ended<started|started<install|duration_mismatch",
    ),
    ("c", INSTALLED, START, "0", "non_positive"),
    ("c", INSTALLED, "11.2.2021 6:00", "14400", "outlier"),
]


@pytest.fixture(scope="module")
def table(frame):
    """Return a factory that builds a DataFrame from a schema and dicts; missing fields are null."""
    return lambda schema, rows: frame(
        schemas.to_ddl(schema), [[*map(r.get, schema)] for r in rows]
    )


@pytest.fixture(scope="module")
def screen(table):
    columns = ("asset_id", "installed_at", "ended_at", "duration_raw")
    rows = [
        dict(zip(columns, fault), row_no=n, started_at=START)
        for n, fault in enumerate(FAULTS)
    ]
    return cleaning.FaultScreen.of(table(schemas.RAW_FAULTS, rows))


def test_keeps_valid_faults_and_reports_all_rejection_reasons(screen):
    events_df = screen.events().select("row_no", "asset_id", "outage_minutes")
    assert sorted(events_df.collect()) == [(0, "a", 30), (1, "a", 40), (2, "b", 50)]
    expected_reasons = {
        n: fault[-1] for n, fault in enumerate(FAULTS) if fault[-1] != "kept"
    }
    assert (
        dict(screen.rejected().select("row_no", "reasons").collect())
        == expected_reasons
    )
    issues = dict(
        screen.temporal_issues().select("row_no", "elapsed_minutes").collect()
    )
    assert issues == pytest.approx({6: 45 + 1 / 60, 7: -60})


def test_range_checks_allow_boundary_values_and_nulls(frame):
    start = datetime(1950, 1, 1)
    end = datetime(2025, 12, 1)
    rows = [(start, -90.0), (end, 90.5), (end.replace(second=1), -91.0), (None, None)]
    checks = [
        validation.not_null("since"),
        validation.date_range("since", start.date(), end.date()),
        validation.numeric_range("latitude", -90, 90),
        validation.numeric_range("latitude", low=-91),
    ]
    report_df = validation.validate(
        frame("since timestamp_ntz, latitude double", rows), checks
    )
    actual = report_df.select("violations", "null_count", "passed").collect()
    assert actual == [(1, 1, False), (1, 1, False), (2, 1, False), (0, 1, True)]


def test_rollup_resolves_conflicts_per_source_and_prefers_entire_fault_log_record(
    frame,
):
    def january_date(day: int) -> datetime:
        return datetime(2024, 1, day)

    common_schema = (
        "row_no long, asset_id string, asset_type string, installed_at timestamp_ntz, "
        "customers long, brand string, city string, latitude double"
    )
    faults = [
        (9, "a", "Hat", january_date(2), 5, "b", "Late", None, january_date(10)),
        (4, "a", "Pano", january_date(1), 7, "B", "Early", None, january_date(20)),
        (1, "a", "Pano", january_date(3), None, None, None, None, january_date(15)),
    ]
    register = [(1, "a", "Hat", january_date(5), 99, "x", "x", 38.0)]
    register += [(2, "b", "Pano", january_date(6), None, None, None, 0.0)]
    register += [(3, "c", "Hat", january_date(31), 1, None, None, None)]
    rollup_df = assets.roll_up_assets(
        frame(f"{common_schema}, started_at timestamp_ntz", faults),
        frame(common_schema, register),
    )
    master_df = assets.build_asset_master(
        rollup_df, january_date(26), min_assets_per_type=2
    )
    attribute_columns = (
        "asset_id",
        "asset_type",
        "customers",
        "brand",
        "city",
        "location_known",
    )
    history_columns = ("fault_count", "first_fault_at", "age_days", "has_failed")
    assert sorted(master_df.select(*attribute_columns, *history_columns).collect()) == [
        ("a", "Pano", 7, "B", "Early", 0, 3, january_date(10), 19, 1),
        ("b", "Pano", -1, None, None, 1, 0, None, 20, 0),
        ("c", "Diger", 1, None, None, 0, 0, None, 0, 0),
    ]
