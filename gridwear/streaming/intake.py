"""Streaming validation of incoming fault reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from gridwear.operators import cleaning
from gridwear.sources.schemas import to_ddl
from gridwear.sources.warehouse import Warehouse
from gridwear.streaming import sinks

INTAKE = "fault_intake"
EVENTS, QUARANTINE = "events", "quarantine"

CHECKED_REPORTS = {
    "row_no": "bigint",
    "status": "string",
    "asset_id": "string",
    "asset_type": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "outage_minutes": "double",
    "cause": "string",
    "customers": "bigint",
}


def validate_reports(raw_faults: DataFrame) -> DataFrame:
    """Parse reports and set `status` to the first failed cleaning rule, or to "accepted".

    Statistics over the full log are unavailable in a stream, so durations are assumed to be in
    milliseconds and the outlier rule is not applied.
    """
    parsed_df = cleaning.parse_faults(raw_faults)
    validated_df = cleaning.validate_durations(
        parsed_df, cleaning.MILLISECONDS_PER_MINUTE
    )
    status = coalesce("rejected_by", lit("accepted"))
    return validated_df.withColumn("status", status).select(*CHECKED_REPORTS)


def filter_accepted_reports(raw_faults: DataFrame) -> DataFrame:
    """Return the reports that pass `validate_reports`."""
    return cleaning.add_pushdown_barrier(validate_reports(raw_faults)).filter(
        col("status") == "accepted"
    )


def start_intake(
    raw_faults: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append accepted reports to the events table and rejected ones to the quarantine table.

    Both are partitions of a single file sink, whose metadata log commits each micro-batch to both
    exactly once.
    """
    target_table = when(col("status") == "accepted", EVENTS).otherwise(QUARANTINE)
    writer = (
        validate_reports(raw_faults)
        .withColumn("table", target_table)
        .writeStream.partitionBy("table")
    )
    writer = writer.format("parquet").option("path", f"{warehouse.root}/{INTAKE}")
    return sinks.start(writer, warehouse, INTAKE, every)


def read_intake(warehouse: Warehouse, *tables: str) -> DataFrame:
    """Read the committed reports from `EVENTS`, `QUARANTINE` or both."""
    reader = warehouse.spark.read.schema(to_ddl({**CHECKED_REPORTS, "table": "string"}))
    reports_df = reader.parquet(f"{warehouse.root}/{INTAKE}")
    return reports_df.filter(col("table").isin(*tables)).drop("table")
