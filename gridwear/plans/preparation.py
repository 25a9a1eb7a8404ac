"""Pipeline stage 1: validate and clean both inputs, and write the tables used downstream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from gridwear.operators import observation, profiling
from gridwear.operators.reshaping import union_with_label
from gridwear.plans import tables
from gridwear.plans.fleet import Fleet
from gridwear.plans.job import job
from gridwear.session import run_in_parallel
from gridwear.sources import files, inputs
from gridwear.sources.scratch import create_local_df
from gridwear.sources.warehouse import Warehouse

_SHARED_TABLES = (
    tables.EVENTS,
    tables.RUN_METADATA,
    tables.ASSET_MASTER,
    tables.SURVIVAL_BASE,
)


def store_core_tables(warehouse: Warehouse, fleet: Fleet) -> dict[str, DataFrame]:
    """Write the tables that every downstream stage reads: events, asset master and run metadata."""
    window = observation.compute_observation_window(fleet.events)
    fault_log_tables = {
        tables.EVENTS: fleet.events,
        tables.RUN_METADATA: observation.build_run_metadata(window),
    }
    persisted, master = run_in_parallel(
        warehouse.spark,
        [
            lambda: warehouse.write_all(fault_log_tables),
            lambda: warehouse.write_bucketed(tables.ASSET_MASTER, fleet.master),
        ],
    )
    return persisted | {tables.ASSET_MASTER: master}


def _count_rows_and_assets(df: DataFrame) -> DataFrame:
    asset_count = count_distinct("asset_id") if "asset_id" in df.columns else lit(None)
    return df.agg(
        count("*").alias("row_count"), asset_count.cast("long").alias("asset_count")
    )


def prepare_data(warehouse: Warehouse, fleet: Fleet) -> DataFrame:
    """Write the events, asset tables, data quality reports and run metadata.

    Returns the row and asset counts of each table. Raises `InsufficientHistoryError`, before
    anything is written, if the valid faults span less than two years.
    """

    def check_history() -> None:
        observation.require_min_history(
            observation.compute_observation_window(fleet.events)
        )

    run_in_parallel(warehouse.spark, [check_history, fleet.parse_register_once])

    def write_asset_tables() -> dict[str, DataFrame]:
        core_tables = store_core_tables(warehouse, fleet)
        capped_lifetimes = fleet.survival.filter("capped")
        survival_tables = {
            tables.SURVIVAL_BASE: fleet.survival,
            tables.EXTREME_LIFETIMES: capped_lifetimes,
        }
        return core_tables | warehouse.write_all(survival_tables)

    def write_register_and_reports() -> dict[str, DataFrame]:
        null_counts = profiling.NullCounts.of(
            fleet.raw_faults, fleet.raw_register
        ).stored()
        return warehouse.write_all(
            {
                tables.REGISTER: fleet.register,
                tables.TEMPORAL_ISSUES: fleet.screen.temporal_issues(),
                tables.DURATION_OUTLIERS: fleet.screen.outliers(),
                "missingness_report": null_counts.by_column(),
                "missingness_by_type": null_counts.by_type(),
            }
        )

    asset_tables, report_tables = run_in_parallel(
        warehouse.spark, [write_asset_tables, write_register_and_reports]
    )
    table_counts = {
        name: _count_rows_and_assets(df)
        for name, df in (asset_tables | report_tables).items()
    }
    return union_with_label("output_name", table_counts)


def _get_lineage(warehouse: Warehouse, fingerprint: str) -> tuple[str, list]:
    return fingerprint, [warehouse.version(name) for name in _SHARED_TABLES]


def _record_lineage(warehouse: Warehouse, fingerprint: str) -> None:
    schema = "inputs string, versions array<string>"
    lineage = create_local_df(
        warehouse.spark, [_get_lineage(warehouse, fingerprint)], schema
    )
    warehouse.write(tables.PREPARED_INPUTS, lineage)


@job
def prepare_files(
    warehouse: Warehouse,
    faults_path: str,
    register_path: str,
    *,
    keep_rejected: bool = False,
) -> DataFrame:
    """Run `prepare_data` on the two input paths and record the lineage of the output tables.

    Malformed CSV rows are quarantined with their raw text. If `keep_rejected` is set, all rejected
    faults are written too.
    """
    spark = warehouse.spark
    paths = {"faults": faults_path, "register": register_path}
    fingerprint = files.fingerprint(spark, *paths.values())
    fleet = Fleet.read(spark, *paths.values())
    table_counts = prepare_data(warehouse, fleet)
    quarantine = (
        {tables.REJECTED_FAULTS: fleet.screen.rejected()} if keep_rejected else {}
    )
    for name, path in paths.items():
        if inputs.is_csv(path):
            quarantine[f"malformed_{name}"] = inputs.read_malformed_rows(spark, path)
    warehouse.write_all(quarantine)
    _record_lineage(warehouse, fingerprint)
    return table_counts


def ensure_shared_tables(
    warehouse: Warehouse, faults_path: str, register_path: str
) -> None:
    """Fully rebuild the shared tables unless they are already up to date with these input files."""
    fingerprint = files.fingerprint(warehouse.spark, faults_path, register_path)
    if warehouse.has(tables.PREPARED_INPUTS):
        if warehouse.read(tables.PREPARED_INPUTS).first() == _get_lineage(
            warehouse, fingerprint
        ):
            return
    fleet = Fleet.read(warehouse.spark, faults_path, register_path)
    store_core_tables(warehouse, fleet)
    warehouse.write(tables.SURVIVAL_BASE, fleet.survival)
    _record_lineage(warehouse, fingerprint)
