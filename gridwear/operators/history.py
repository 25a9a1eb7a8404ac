"""Per-asset fault history features: recency, frequency, time between faults and causes."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    least,
    lit,
    size,
    struct,
    try_divide,
    unix_date,
)

from gridwear.functions.numbers import clip
from gridwear.functions.time import DAYS_PER_YEAR, days, days_between, timestamp_ntz_lit
from gridwear.operators.categories import (
    collect_distinct_ordered,
    aggregate_text_columns,
)
from gridwear.operators.observation import FORECAST_DAYS
from gridwear.operators.ordering import running_totals
from gridwear.operators.quantiles import group_median
from gridwear.operators.reshaping import explode_records
from gridwear.sources.scratch import materialize

UNKNOWN_CAUSE = "UNKNOWN"
# Maps each fault-rate window length in days to its weight in the weighted rate.
RATE_WEIGHTS = {30: 0.5, 90: 0.3, 365: 0.2}
SECOND_CUTOFF_SHIFT_DAYS = 180


def exposure_days(as_of: date | None) -> Column:
    """Return an asset's days in service up to the as-of date, with a minimum of 1."""
    return clip(days_between(col("installed_at"), timestamp_ntz_lit(as_of)), low=1)


def annual_rate(as_of: date | None) -> Column:
    """Return an asset's faults per year in service."""
    return col("fault_count") * DAYS_PER_YEAR / exposure_days(as_of)


def fault_trend(
    assets: DataFrame,
    events: DataFrame,
    log_end: datetime | None,
    rate_weights: Mapping[int, float] = RATE_WEIGHTS,
) -> DataFrame:
    """Compute each asset's year-over-year change in fault count and recent daily fault rates."""

    def in_window(span: int) -> Column:
        return col("started_at") > timestamp_ntz_lit(log_end) - days(span)

    counts = (
        events.filter(in_window(max(730, *rate_weights)))
        .groupBy("asset_id")
        .agg(
            count_if(in_window(365)).alias("last_year"),
            count_if(in_window(730) & ~in_window(365)).alias("year_before"),
            (2 * count_if(in_window(365)) - count_if(in_window(730))).alias(
                "fault_trend"
            ),
            *(
                (count_if(in_window(span)) / span).alias(f"rate_{span}d")
                for span in rate_weights
            ),
        )
    )
    weighted_sum = sum(
        weight * col(f"rate_{span}d") for span, weight in rate_weights.items()
    )
    trend = assets.select("asset_id").join(counts, "asset_id", "left").fillna(0)
    return trend.withColumn("weighted_rate", weighted_sum / sum(rate_weights.values()))


def compute_mean_fault_gaps(
    events: DataFrame, by: Sequence[str], cutoffs: Column | None = None
) -> DataFrame:
    """Compute `faults`, `last_fault_at` and the mean gap between faults in whole days per group.

    Faults on the same calendar day are less than a day apart and add nothing to the sum, so only
    each day's first and last start times are sorted, regardless of an asset's fault count.

    Given an array of `cutoffs`, return one row per group and `cutoff`, using the faults up to
    midnight at the start of that date. All cutoffs share a single sort.
    """
    start = col("started_at")
    day = start.cast("date")
    # Group faults at exactly midnight separately: only they are included in that day's cutoff.
    daily = events.groupBy(*by, day, start > day.cast("timestamp_ntz")).agg(
        count("*").alias("faults"),
        F.min(start).alias("first"),
        F.max(start).alias("last"),
    )
    previous_start = lag("last").over(Window.partitionBy(*by).orderBy("first"))
    gaps = daily.withColumn(
        "gap", coalesce(days_between(previous_start, col("first")), lit(0))
    )
    if cutoffs is not None:
        within_cutoff = col("last") <= col("cutoff").cast("timestamp_ntz")
        gaps = gaps.withColumn("cutoff", explode(cutoffs)).filter(within_cutoff)
        by = [*by, "cutoff"]
    return gaps.groupBy(*by).agg(
        F.sum("faults").alias("faults"),
        F.max("last").alias("last_fault_at"),
        try_divide(F.sum("gap"), F.sum("faults") - 1).alias("mtbf_days"),
    )


def compute_mtbf(master: DataFrame, events: DataFrame, as_of: date | None) -> DataFrame:
    """Compute each asset's mean time between failures (MTBF) from fault gaps and service time."""
    return master.join(
        compute_mean_fault_gaps(events, ["asset_id"]), "asset_id", "left"
    ).select(
        "asset_id",
        "fault_count",
        "mtbf_days",
        try_divide(exposure_days(as_of), "fault_count").alias("operating_mtbf_days"),
    )


def compute_rolling_counts(events: DataFrame, window_days: int) -> DataFrame:
    """For each fault, count its asset's `faults` in the `window_days` ending at its start time.

    Each fault emits +1 when it starts and -1 when it leaves the window, so the count is a running
    total. A zero-delta query row reads that total after all deltas with the same timestamp. This
    takes one shuffle and linear time and, unlike a sliding window, parallelizes within an asset.
    """
    start = col("started_at")
    deltas = ((start, 1), (start + days(window_days), -1), (start, 0))
    delta_records = explode_records(
        {"started_at": ts, "step": delta} for ts, delta in deltas
    )
    is_query_row = col("step") == 0
    order = ["started_at", is_query_row, "row_no"]
    totals = running_totals(
        events.select("row_no", "asset_id", delta_records),
        ["asset_id"],
        order,
        {"faults": col("step")},
    )
    return totals.filter(is_query_row).select(
        "row_no", "asset_id", "started_at", "faults"
    )


def compute_peak_counts(events: DataFrame, window_days: int) -> DataFrame:
    """Return each asset's peak rolling count (`faults`) and when it first occurred (`peak_at`).

    Counts are defined as in `compute_rolling_counts`. Time is split into periods of the window's
    length, so the faults in the window at the start of a period are exactly those that expire
    during it. Each period can therefore be summed independently over distinct timestamps,
    regardless of the asset's fault count.
    """
    start, step = col("started_at"), col("step")
    deltas = ((start, col("count")), (start + days(window_days), -col("count")))
    delta_records = explode_records(
        {"started_at": ts, "step": delta} for ts, delta in deltas
    )
    period_window = Window.partitionBy("asset_id", "period").orderBy(start)
    full_period_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_count = F.sum(step).over(period_window) - F.sum(least(step, lit(0))).over(
        full_period_window
    )
    peak = F.min(struct((-col("faults")).alias("negated"), start))
    return (
        events.groupBy("asset_id", start)
        .count()
        .select("asset_id", delta_records)
        .withColumn("period", floor(unix_date(start.cast("date")) / window_days))
        .withColumn("faults", rolling_count)
        .filter(step > 0)
        .groupBy("asset_id")
        .agg((-peak["negated"]).alias("faults"), peak["started_at"].alias("peak_at"))
    )


def build_cause_history(events: DataFrame, separator: str = ", ") -> DataFrame:
    """Concatenate each asset's distinct causes in order of first appearance in the log."""
    return collect_distinct_ordered(events, "asset_id", "cause").select(
        "asset_id",
        size("values").cast("long").alias("cause_count"),
        array_join("values", separator).alias("causes"),
    )


def get_most_frequent_causes(events: DataFrame) -> DataFrame:
    """Return the most frequent known cause for each asset that has one."""
    known_causes = events.filter(col("cause") != UNKNOWN_CAUSE)
    return aggregate_text_columns(
        known_causes, ["asset_id"], ["cause"]
    ).withColumnRenamed("cause", "dominant_cause")


def training_cutoff(as_of: date | None, shift_days: int = 0) -> date | None:
    """Return the last date with a fully observed forecast horizon, minus `shift_days`."""
    return as_of and as_of - timedelta(days=FORECAST_DAYS + shift_days)


def build_point_in_time_snapshots(
    master: DataFrame,
    events: DataFrame,
    cutoffs: Sequence[date | None],
    forecast_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Build point-in-time features per asset and cutoff, labeled by failure in `forecast_days`.

    No data after a cutoff leaks into the features. Assets with fewer than two faults are imputed
    with the cutoff's median MTBF, and assets with no faults use their age as `days_since_fault`.
    """
    cutoff_dates = array(*(timestamp_ntz_lit(day).cast("date") for day in cutoffs))
    exploded_cutoff = explode(cutoff_dates)
    cutoff = col("cutoff").cast("timestamp_ntz")
    start = col("started_at")
    join_keys = ["asset_id", "cutoff"]
    faults = events.select("asset_id", start, exploded_cutoff.alias("cutoff"))
    history = materialize(compute_mean_fault_gaps(events, ["asset_id"], cutoff_dates))
    future_faults = faults.filter(
        (start > cutoff) & (start <= cutoff + days(forecast_days))
    )
    positive_labels = future_faults.groupBy(*join_keys).agg(lit(1).alias("label"))
    median_mtbf = group_median(history, "cutoff", "mtbf_days")
    return (
        master.select(
            "asset_id", "asset_type", "installed_at", exploded_cutoff.alias("cutoff")
        )
        .filter(col("installed_at") <= cutoff)
        .join(history, join_keys, "left")
        .join(positive_labels, join_keys, "left")
        .select(
            "cutoff",
            "asset_id",
            "asset_type",
            "installed_at",
            days_between(col("installed_at"), cutoff).alias("age_days"),
            coalesce("faults", lit(0)).alias("past_faults"),
            coalesce("mtbf_days", median_mtbf).alias("mtbf_days"),
            days_between(coalesce("last_fault_at", "installed_at"), cutoff).alias(
                "days_since_fault"
            ),
            coalesce("label", lit(0)).alias("label"),
        )
    )
