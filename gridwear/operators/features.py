"""Per-asset feature engineering for the failure models."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    exp,
    greatest,
    lit,
    log1p,
    month,
    sin,
    when,
)

from gridwear.functions.numbers import clip
from gridwear.functions.text import parse_voltage_lenient
from gridwear.functions.time import days_between, timestamp_ntz_lit
from gridwear.operators import chronic
from gridwear.sources.schemas import ENVIRONMENT_COLUMNS

DECAY_PER_DAY = 0.01
# Per-customer weight in an asset's stress score, by area type.
STRESS_WEIGHTS = {
    name: 1.0 if name.startswith("rural") else 1.5 for name in ENVIRONMENT_COLUMNS
}

_LOCATION_COLUMNS = ("latitude", "longitude", "city", "district", "neighborhood")
FEATURE_ATTRIBUTES = (
    *_LOCATION_COLUMNS,
    "customers",
    *ENVIRONMENT_COLUMNS,
    "maintenance_count",
    "kva",
    "voltage_text",
)

# A single fault is too common to count as a chronic level among the features.
_LEVEL_THRESHOLDS = {
    level: threshold
    for level, threshold in chronic.LEVEL_THRESHOLDS.items()
    if threshold > 1
}


def build_feature_table(
    master_df: DataFrame,
    events_df: DataFrame,
    as_of: date | None,
    *,
    decay_per_day: float = DECAY_PER_DAY,
    stress_weights: Mapping[str, float] = STRESS_WEIGHTS,
) -> DataFrame:
    """Build history, recency, seasonality, customer and environment features, one row per asset.

    Time is measured up to midnight at the start of `as_of`. `decayed_index` is a count of earlier
    faults, weighted by exponential decay on their age. The events are aggregated only once.
    """
    as_of_ts = timestamp_ntz_lit(as_of)
    fault_age = days_between(col("started_at"), as_of_ts)
    fault_stats_df = events_df.groupBy("asset_id").agg(
        chronic.count_faults_last_year(as_of),
        F.sum(when(fault_age >= 0, exp(-decay_per_day * fault_age))).alias(
            "decayed_index"
        ),
    )
    month_angle = 2 * math.pi * month(as_of_ts) / 12
    customers = greatest("customers", lit(0))
    stress = sum(
        weight * coalesce(name, lit(0.0)) for name, weight in stress_weights.items()
    )
    return (
        master_df.join(fault_stats_df, "asset_id", "left")
        .fillna(0, ["faults_365d", "decayed_index"])
        .select(
            "asset_id",
            "asset_type",
            "installed_at",
            "age_days",
            "has_failed",
            "fault_count",
            "last_fault_at",
            *_LOCATION_COLUMNS,
            customers.alias("customers"),
            "maintenance_count",
            "kva",
            parse_voltage_lenient(col("voltage_text")).alias("voltage_kv"),
            "faults_365d",
            *(
                column.alias(name)
                for name, column in chronic.build_level_columns(
                    _LEVEL_THRESHOLDS
                ).items()
            ),
            "decayed_index",
            clip(days_between(col("last_fault_at"), as_of_ts), low=0).alias(
                "days_since_fault"
            ),
            sin(month_angle).alias("season_sin"),
            cos(month_angle).alias("season_cos"),
            log1p(customers).alias("log_customers"),
            stress.alias("stress"),
        )
    )
