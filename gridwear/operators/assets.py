"""Aggregate fault and register rows into one record per asset and derive time to first failure."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    least,
    lit,
    min_by,
    nvl,
    row_number,
    when,
)

from gridwear.functions.numbers import clip
from gridwear.functions.text import parse_voltage_lenient, parse_voltage_strict
from gridwear.functions.time import DAYS_PER_YEAR, days_between, timestamp_ntz_lit
from gridwear.operators.categories import group_rare_categories, aggregate_text_columns
from gridwear.sources.schemas import ATTRIBUTES, ENVIRONMENT_COLUMNS
from gridwear.sources.scratch import materialize

MIN_ASSETS_PER_TYPE = 30
OTHER_TYPE = "Diger"
UNKNOWN_CUSTOMERS = -1
# Sixty years. Longer lifetimes come from placeholder installation dates.
MAX_LIFETIME_DAYS = 21_900

# Columns grouped by the aggregation that resolves conflicts between an asset's rows.
_MIN_COLUMNS = ("installed_at", "first_maintenance_at")
_MAX_COLUMNS = (
    "customers",
    *ENVIRONMENT_COLUMNS,
    "maintenance_count",
    "last_maintenance_at",
    "kva",
    "days_since_maintenance",
)
_MODE_COLUMNS = (
    "asset_type",
    "last_maintenance_type",
    "brand",
    "voltage_text",
    "voltage_class",
    "work_order_types",
)
_EARLIEST_NUMERIC_COLUMNS = ("latitude", "longitude")
_EARLIEST_TEXT_COLUMNS = ("city", "district", "neighborhood")


def roll_up_assets(faults_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Aggregate the cleaned inputs to one record per asset and `origin` ("faults" or "register").

    Optional attribute columns are aggregated only if present in the inputs.
    """
    keys = ["origin", "asset_id"]
    combined_df = faults_df.withColumn("origin", lit("faults")).unionByName(
        register_df.withColumn("origin", lit("register")), allowMissingColumns=True
    )

    def existing_columns(names):
        return [name for name in names if name in combined_df.columns]

    min_max_aggs = [
        *(F.min(name).alias(name) for name in existing_columns(_MIN_COLUMNS)),
        *(F.max(name).alias(name) for name in existing_columns(_MAX_COLUMNS)),
    ]
    partial_aggs = [
        count("started_at").alias("fault_count"),
        F.min("started_at").alias("first_fault_at"),
        F.max("started_at").alias("last_fault_at"),
        *min_max_aggs,
    ]
    final_aggs = [
        nvl(F.sum("fault_count"), lit(0)).alias("fault_count"),
        F.min("first_fault_at").alias("first_fault_at"),
        F.max("last_fault_at").alias("last_fault_at"),
        *min_max_aggs,
    ]
    for name in existing_columns(_EARLIEST_NUMERIC_COLUMNS):
        row_no = when(isnotnull(name), col("row_no"))
        partial_aggs += [
            min_by(name, row_no).alias(name),
            F.min(row_no).alias(f"_row_{name}"),
        ]
        final_aggs.append(min_by(name, f"_row_{name}").alias(name))
    text_columns = existing_columns(_MODE_COLUMNS), existing_columns(
        _EARLIEST_TEXT_COLUMNS
    )
    return aggregate_text_columns(
        combined_df,
        keys[::-1],
        *text_columns,
        subtotals=partial_aggs,
        totals=final_aggs,
    ).select(
        *keys,
        "asset_type",
        "installed_at",
        "fault_count",
        "first_fault_at",
        "last_fault_at",
        *existing_columns(ATTRIBUTES),
    )


def build_asset_master(
    rollup_df: DataFrame,
    log_end: datetime | None,
    *,
    min_assets_per_type: int = MIN_ASSETS_PER_TYPE,
    age_at_last_fault: bool = True,
) -> DataFrame:
    """Deduplicate to one row per asset, preferring the whole fault log record over the register's.

    Age is measured at the last fault for failed assets and at `log_end` for the rest. This leaks
    the failure label into age; disable `age_at_last_fault` to measure every age at `log_end`.
    """
    has_failed = col("fault_count") > 0
    dedup_window = Window.partitionBy("asset_id").orderBy(desc("fault_count"))
    deduped_df = rollup_df.withColumn(
        "_choice", row_number().over(dedup_window)
    ).filter("_choice = 1")
    master_df = materialize(deduped_df.drop("origin", "_choice"))
    master_df = group_rare_categories(
        master_df, "asset_type", min_assets_per_type, OTHER_TYPE
    )
    if "customers" in master_df.columns:
        master_df = master_df.fillna({"customers": UNKNOWN_CUSTOMERS})
    if "latitude" in master_df.columns:
        master_df = master_df.withColumn(
            "location_known", isnotnull("latitude").cast("int")
        )
    age_end = (
        coalesce("last_fault_at", timestamp_ntz_lit(log_end))
        if age_at_last_fault
        else timestamp_ntz_lit(log_end)
    )
    age = clip(days_between(col("installed_at"), age_end), low=0)
    return master_df.withColumns(
        {"age_days": age, "has_failed": has_failed.cast("int")}
    )


def build_survival_base(
    master_df: DataFrame, log_end: datetime | None, max_days: int = MAX_LIFETIME_DAYS
) -> DataFrame:
    """Compute each asset's days from installation to first fault, right-censored at `log_end`.

    Lifetimes under one day are dropped, and lifetimes above `max_days` are capped.
    Faults from before the log began are unobserved, so old assets' lifetimes are biased upward.
    """
    lifetime = days_between(
        col("installed_at"), coalesce("first_fault_at", timestamp_ntz_lit(log_end))
    )
    return master_df.filter(lifetime >= 1).select(
        "asset_id",
        "asset_type",
        "installed_at",
        "first_fault_at",
        col("has_failed").alias("event"),
        least(lifetime, lit(max_days)).alias("duration_days"),
        (lifetime > max_days).alias("capped"),
        (lifetime / DAYS_PER_YEAR).alias("uncapped_years"),
    )


def parse_nameplate_ratings(master_df: DataFrame) -> DataFrame:
    """Return each asset's rated power and its voltage, parsed both leniently and strictly."""
    voltage_text = col("voltage_text")
    return master_df.select(
        "asset_id",
        "kva",
        voltage_text,
        parse_voltage_lenient(voltage_text).alias("voltage_kv"),
        parse_voltage_strict(voltage_text).alias("strict_kv"),
    )
