"""Running totals of accepted reports, per asset and per month.

Both are streaming aggregations, so skewed assets or months are partially aggregated before the
shuffle and the state has one row per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, trunc
from pyspark.sql.streaming import StreamingQuery

from gridwear.sources.warehouse import Warehouse
from gridwear.streaming import sinks
from gridwear.streaming.intake import filter_accepted_reports

ASSET_STATE = sinks.KeyedTable("asset_fault_state", ("asset_id",))
MONTHLY_FAULTS = sinks.KeyedTable("monthly_faults", ("month_start", "asset_type"))


def start_asset_state(
    raw_faults: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each asset's fault count, first and last fault times and latest cause."""
    asset_state_df = (
        filter_accepted_reports(raw_faults)
        .groupBy("asset_id")
        .agg(
            count("*").alias("fault_count"),
            F.min("started_at").alias("first_fault_at"),
            F.max("started_at").alias("last_fault_at"),
            F.sum("outage_minutes").alias("outage_minutes"),
            F.max("customers").alias("max_customers"),
            max_by("cause", struct("started_at", "row_no")).alias("last_cause"),
        )
    )
    return ASSET_STATE.keep_current(asset_state_df, warehouse, every)


def start_monthly_faults(
    raw_faults: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain fault counts and outage minutes by month and asset type, including past months."""
    monthly_df = (
        filter_accepted_reports(raw_faults)
        .groupBy(
            trunc(col("started_at").cast("date"), "month").alias("month_start"),
            coalesce("asset_type", lit("Unknown")).alias("asset_type"),
        )
        .agg(
            count("*").alias("faults"), F.sum("outage_minutes").alias("outage_minutes")
        )
    )
    return MONTHLY_FAULTS.keep_current(monthly_df, warehouse, every)
