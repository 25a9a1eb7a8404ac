"""Helpers for comparing Spark results with DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gridwear.queries import sql


def run_reference_query(name: str, data_dir) -> pa.Table:
    """Run the named query's reference SQL against the tables in `data_dir`."""
    return run_sql(sql.build_statement(name), data_dir)


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return conn.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_cols = {
        name: pc.round(table[name], 6)
        for name in table.column_names
        if name not in exact_cols
    }
    keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats to nine digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            mismatches = [pair for pair in pairs if pair[0] != pair[1]]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows: {mismatches[:3]}"


def read_export(warehouse, name: str) -> pd.DataFrame:
    """Read all of an export's CSV part files with pandas, independently of Spark."""
    part_files = sorted(Path(warehouse.root, name).rglob("*.csv"))
    id_dtypes = dict.fromkeys(("asset_id", "CBS_ID"), str)
    pdfs = [
        pd.read_csv(path, encoding="utf-8-sig", dtype=id_dtypes) for path in part_files
    ]
    return pd.concat([pdf for pdf in pdfs if len(pdf)] or pdfs, ignore_index=True)
