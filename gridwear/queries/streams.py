"""Streaming queries. Each runs until all available fault records have been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridwear.queries import data
from gridwear.sources import inputs
from gridwear.sources.warehouse import Warehouse
from gridwear.streaming import alerts, intake, totals


def _run_available_batches(
    start_query: Callable, spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, output_dir)
    path = data.path(data_dir, data.FAULTS)
    start_query(
        inputs.spread(inputs.read_fault_stream(spark, path), path), warehouse
    ).awaitTermination()
    return warehouse


def stream_fault_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all fault records with their status, from both the event and quarantine tables."""
    warehouse = _run_available_batches(intake.start_intake, spark, data_dir, output_dir)
    return intake.read_intake(warehouse, intake.EVENTS, intake.QUARANTINE)


def stream_asset_fault_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each asset's fault count, first and last fault, and latest cause."""
    return totals.ASSET_STATE.read(
        _run_available_batches(totals.start_asset_state, spark, data_dir, output_dir)
    )


def stream_chronic_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return assets that had three faults within 90 days and when each first met that threshold."""
    return alerts.ALERTS.read(
        _run_available_batches(alerts.start_alerts, spark, data_dir, output_dir)
    )


def stream_monthly_faults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate faults and outage minutes by event month and asset type, including late data."""
    warehouse = _run_available_batches(
        totals.start_monthly_faults, spark, data_dir, output_dir
    )
    return totals.MONTHLY_FAULTS.read(warehouse)
