"""Ingestion of external data deliveries. All jobs in this module are idempotent."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from gridwear.operators import cleaning, ensemble
from gridwear.operators.joins import join_lookup
from gridwear.operators.reshaping import union_with_label
from gridwear.plans import tables
from gridwear.session import run_in_parallel
from gridwear.sources import extracts, inputs
from gridwear.sources.scratch import materialize
from gridwear.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXTRACT_READERS = {
    "faults": extracts.parse_fault_lines,
    "register": extracts.parse_register_lines,
}


def load_deliveries(
    warehouse: Warehouse, faults_path: str, register_path: str
) -> DataFrame:
    """Load each input into one typed table, `loaded/<origin>`, handling schema drift across files.

    Every row is kept and tagged with the `layout_no` of its file. Returns the persisted layouts
    table, which records each column's source type per layout. Nothing is written if any file is
    missing a required column.
    """
    spark = warehouse.spark
    sources = {
        "faults": inputs.open_faults(spark, faults_path),
        "register": inputs.open_register(spark, register_path),
    }
    layouts = union_with_label(
        "origin", {origin: source.layouts() for origin, source in sources.items()}
    )
    for missing in layouts.filter(isnull("stored_type")).collect():
        log.warning(
            "%d files like %s lack %s",
            missing.files,
            missing.first_file,
            missing.column_name,
        )
    typed_tables = {
        f"loaded/{origin}": cleaning.parse_columns(source.rows(with_layout=True))
        for origin, source in sources.items()
    }
    return warehouse.write_all({**typed_tables, tables.DELIVERY_LAYOUTS: layouts})[
        tables.DELIVERY_LAYOUTS
    ]


def read_loaded_rows(
    warehouse: Warehouse, traced_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the union of both loaded inputs, with an `origin` column identifying the source.

    For each column in `traced_cols`, adds `<column>_type` with its type in the row's source file.
    """
    faults, register = (
        warehouse.read(f"loaded/{origin}").withColumn("origin", lit(origin))
        for origin in ("faults", "register")
    )
    df = faults.unionByName(register, allowMissingColumns=True)
    join_keys = ["origin", "layout_no"]
    for name in traced_cols:
        source_types = warehouse.read(tables.DELIVERY_LAYOUTS).filter(
            col("column_name") == name
        )
        df = join_lookup(
            df,
            source_types.select(*join_keys, col("stored_type").alias(f"{name}_type")),
            join_keys,
        )
    return df


def load_extracts(warehouse: Warehouse, lines: DataFrame, kind: str) -> DataFrame:
    """Load the raw CSV lines of one extract kind and return their status and parsed values.

    Valid lines are appended to `extracts/<kind>`. Malformed lines, and all lines of a file missing
    a required column, are appended with their raw text to `extracts/<kind>_quarantine`.
    """
    parsed = materialize(EXTRACT_READERS[kind](lines))
    is_valid = col("status") == "loaded"
    outputs = {
        f"extracts/{kind}": parsed.filter(is_valid).drop("status", "line_text"),
        f"extracts/{kind}_quarantine": parsed.filter(~is_valid).select(
            *extracts.LINE_KEY, "status", "line_text"
        ),
    }
    append_tasks = [
        partial(warehouse.append_new, *output, extracts.LINE_KEY)
        for output in outputs.items()
    ]
    run_in_parallel(warehouse.spark, append_tasks)
    return parsed.drop("line_text")


def apply_scoring_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Upsert scoring runs into the current scores table and return it. Runs may be out of order."""
    scores = ensemble.get_latest_scores(runs)
    if warehouse.has(tables.CURRENT_SCORES):
        scores = ensemble.merge_scores(warehouse.read(tables.CURRENT_SCORES), scores)
    return warehouse.write(tables.CURRENT_SCORES, scores)


def blend_delivered_scores(warehouse: Warehouse) -> DataFrame:
    """Write the ensemble of the current delivered scores, an alternative to the fitted models."""
    scores = warehouse.read(tables.CURRENT_SCORES)
    return warehouse.write(
        tables.DELIVERED_ENSEMBLE, ensemble.build_hazard_ensemble(scores)
    )
