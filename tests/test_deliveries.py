"""Tests for reading directories of Parquet files with schema drift. All rows are synthetic."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from gridwear.sources import inputs, schemas


def write_delivery(path, row_no=None, excluded_columns=(), **columns) -> None:
    """Write a single-row Parquet file with the required fault log columns plus `columns`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    row = dict.fromkeys(schemas.REQUIRED_IN_FAULTS, "x") | columns
    row |= {} if row_no is None else {"row_no": row_no}
    pq.write_table(
        pa.table({name: [value] for name, value in row.items()}).drop_columns(
            excluded_columns
        ),
        path,
    )


@pytest.mark.parametrize(
    ("column", "versions"),
    [
        (
            "customers",
            [
                (pa.scalar(1, pa.int32()), 1),
                (2**62 + 1, 2**62 + 1),
                (3.0, 3),
                (" 4.0", 4),
            ]
            + [(float("nan"), None), ("yok", None), (None, None), ([5], None)],
        ),
        (
            "asset_id",
            [("0042", "0042"), (42, "42"), (42.0, "42"), (1e10, "10000000000")]
            + [(Decimal("42.00"), "42"), (Decimal("42.50"), "42.50"), (b"A1", "A1")],
        ),
        (
            "installed_at",
            [
                (date(2021, 2, 1), "2021-02-01"),
                # This time does not exist in the session time zone (DST gap).
                (datetime(2024, 3, 10, 2, 30, 0, 5000), "2024-03-10 02:30:00"),
                (datetime(2024, 7, 1, 6, tzinfo=timezone.utc), "2024-07-01 06:00:00"),
            ],
        ),
    ],
    ids=["numbers", "ids", "times"],
)
def test_casts_every_stored_type_to_declared_type(spark, tmp_path, column, versions):
    for index, (stored_value, _) in enumerate(versions):
        write_delivery(tmp_path / f"{index}.parquet", index, **{column: stored_value})
    readers = (inputs.read_faults, schemas.RAW_FAULTS), (
        inputs.read_register,
        schemas.RAW_REGISTER,
    )
    for read, schema in readers:
        df = read(spark, str(tmp_path))
        assert dict(df.dtypes) == schema
        actual = sorted(df.select("row_no", column).collect())
        assert actual == [(index, value) for index, (_, value) in enumerate(versions)]


def test_files_with_same_schema_share_pruned_scan_and_keep_partition_values(
    spark, tmp_path, capsys
):
    for index in range(6):
        path = (
            tmp_path / f"delivered_on=2025-0{index + 1}-01" / f"part [{index}].parquet"
        )
        write_delivery(
            path,
            None if index == 5 else index,
            customers=[index, index + 0.0][index % 2],
        )
    source = inputs.open_faults(spark, str(tmp_path))
    df = source.rows().select("row_no", "customers", "delivered_on")
    actual = [row[1:] for row in sorted(df.collect())]
    assert actual == [(index, date(2025, index + 1, 1)) for index in range(6)]
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 3 and "cause" not in plan
    layouts_df = (
        source.layouts()
        .filter("column_name = 'customers'")
        .select("files", "stored_type")
    )
    assert layouts_df.collect() == [(3, "bigint"), (2, "double"), (1, "double")]


def test_widens_types_when_no_schema_is_declared(spark, tmp_path):
    write_delivery(
        tmp_path / "1.parquet", code=7, score=1, year=pa.scalar(2024, pa.int16())
    )
    write_delivery(tmp_path / "2.parquet", code="08", score=0.5, year=2025)
    df = inputs.read_table(spark, str(tmp_path)).select("code", "score", "year")
    assert sorted(df.collect()) == [("08", 0.5, 2025), ("7", 1.0, 2024)]
