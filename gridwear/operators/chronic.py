"""Detect chronic assets, i.e. those with recurring faults."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, nullif

from gridwear.functions.numbers import (
    bin_by_lower_bounds,
    double_lit,
    poisson_upper_tail,
    poisson_p_value,
)
from gridwear.functions.time import days, timestamp_ntz_lit
from gridwear.operators import history
from gridwear.operators.ensemble import ENSEMBLE_COLUMNS
from gridwear.sources.schemas import add_missing_columns

# Minimum faults per year for each chronic level (critical, high, medium, watch).
LEVEL_THRESHOLDS = {"KRITIK": 4, "YUKSEK": 3, "ORTA": 2, "IZLEME": 1}
NORMAL = "NORMAL"
LEVEL_FLAG_COLUMNS = {
    "KRITIK": "flag_critical",
    "YUKSEK": "flag_high",
    "ORTA": "flag_medium",
    "IZLEME": "flag_watch",
}

# Minimum faults per year for each tier of the rolling test (critical, high, medium, else low).
ROLLING_TIER_THRESHOLDS = {"KRİTİK": 6, "YÜKSEK": 4, "ORTA": 3}
LOWEST_TIER = "DÜŞÜK"

NORMAL_ANNUAL_RATE = 1.5
BURST_MIN_FAULTS = 3
BURST_WINDOW_DAYS = 90


def count_faults_last_year(as_of: date | None) -> Column:
    """Return an aggregate expression counting faults since midnight 365 days before `as_of`."""
    return count_if(col("started_at") >= timestamp_ntz_lit(as_of) - days(365)).alias(
        "faults_365d"
    )


def build_level_columns(
    thresholds: Mapping[str, int] = LEVEL_THRESHOLDS,
) -> dict[str, Column]:
    """Derive `chronic_level` and its flags from `faults_365d`. Each flag includes higher levels."""
    fault_count = col("faults_365d")
    flags = {
        LEVEL_FLAG_COLUMNS[level]: (fault_count >= threshold).cast("int")
        for level, threshold in thresholds.items()
    }
    return {
        "chronic_level": bin_by_lower_bounds(fault_count, thresholds, NORMAL),
        **flags,
    }


def build_chronic_master(
    master_df: DataFrame,
    events_df: DataFrame,
    as_of: date | None,
    ensemble_df: DataFrame | None = None,
    *,
    quiet_rate: float | None = None,
) -> DataFrame:
    """Return each asset's fault rate, chronic level, forecast, main cause and any model scores.

    The forecast models next year's fault count as Poisson, with last year's count as the mean:
    `p_critical` is the probability of reaching the top level and `p_any` that of any fault. Assets
    with no faults in the last year get no forecast unless `quiet_rate` supplies a fallback mean.
    """
    recent_counts_df = events_df.groupBy("asset_id").agg(count_faults_last_year(as_of))
    poisson_mean = coalesce(
        nullif("faults_365d", lit(0)).cast("double"), double_lit(quiet_rate)
    )
    chronic_df = (
        master_df.join(recent_counts_df, "asset_id", "left")
        .join(history.get_most_frequent_causes(events_df), "asset_id", "left")
        .fillna({"faults_365d": 0, "dominant_cause": "No Faults"})
        .select(
            "asset_id",
            "asset_type",
            "installed_at",
            "first_fault_at",
            "last_fault_at",
            "fault_count",
            history.exposure_days(as_of).alias("exposure_days"),
            history.annual_rate(as_of).alias("annual_rate"),
            "faults_365d",
            *(column.alias(name) for name, column in build_level_columns().items()),
            coalesce(
                poisson_upper_tail(poisson_mean, LEVEL_THRESHOLDS["KRITIK"]), lit(0.0)
            ).alias("p_critical"),
            poisson_upper_tail(poisson_mean, 1).alias("p_any"),
            "dominant_cause",
        )
    )
    if ensemble_df is None:
        return add_missing_columns(chronic_df, ENSEMBLE_COLUMNS)
    return chronic_df.join(
        ensemble_df.select("asset_id", *ENSEMBLE_COLUMNS), "asset_id", "left"
    )


def filter_chronic_assets(chronic_df: DataFrame, min_level: str = "ORTA") -> DataFrame:
    """Filter a chronic master to the assets at `min_level` or above."""
    return chronic_df.filter(col("faults_365d") >= LEVEL_THRESHOLDS[min_level]).select(
        "asset_id",
        "asset_type",
        "chronic_level",
        "faults_365d",
        "fault_count",
        "last_fault_at",
        "annual_rate",
        "p_critical",
        "dominant_cause",
    )


def compute_chronic_state(
    events_df: DataFrame, register_df: DataFrame, as_of: date | None
) -> DataFrame:
    """Compute each asset's fault counts and level in one aggregation, without the asset master."""
    combined_df = events_df.select("asset_id", "started_at").unionByName(
        register_df.select("asset_id"), allowMissingColumns=True
    )
    counts_df = combined_df.groupBy("asset_id").agg(
        count("started_at").alias("fault_count"),
        F.max("started_at").alias("last_fault_at"),
        count_faults_last_year(as_of),
    )
    return counts_df.withColumn("chronic_level", build_level_columns()["chronic_level"])


def run_rolling_rate_test(
    events_df: DataFrame,
    baseline_rate: float = NORMAL_ANNUAL_RATE,
    significance: float = 0.05,
) -> DataFrame:
    """At each fault, run a Poisson test of the asset's trailing-year count against the baseline."""
    fault_count = col("faults")
    p_value = poisson_p_value(fault_count, baseline_rate)
    return history.compute_rolling_counts(events_df, 365).select(
        "row_no",
        "asset_id",
        "started_at",
        fault_count.alias("faults_in_year"),
        p_value.alias("p_value"),
        ((fault_count >= LEVEL_THRESHOLDS["KRITIK"]) & (p_value < significance)).alias(
            "is_chronic"
        ),
        bin_by_lower_bounds(fault_count, ROLLING_TIER_THRESHOLDS, LOWEST_TIER).alias(
            "tier"
        ),
    )


def compute_short_window_flags(
    master_df: DataFrame, events_df: DataFrame, as_of: date | None
) -> DataFrame:
    """Flag assets separately for a 90-day burst, a high 12-month count and a high lifetime rate."""
    peak_counts_df = history.compute_peak_counts(
        events_df, BURST_WINDOW_DAYS
    ).withColumnRenamed("faults", "max_faults_90d")
    recent_counts_df = events_df.groupBy("asset_id").agg(count_faults_last_year(as_of))
    has_high_rate = history.annual_rate(as_of) >= NORMAL_ANNUAL_RATE
    return (
        master_df.join(peak_counts_df, "asset_id", "left")
        .join(recent_counts_df, "asset_id", "left")
        .fillna(0, ["max_faults_90d", "faults_365d"])
        .select(
            "asset_id",
            "max_faults_90d",
            "peak_at",
            (col("max_faults_90d") >= BURST_MIN_FAULTS).alias("flag_90d"),
            (col("faults_365d") >= BURST_MIN_FAULTS).alias("flag_12m"),
            coalesce(has_high_rate, lit(False)).alias("flag_rate"),
        )
    )
