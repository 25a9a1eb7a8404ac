"""Exact quantiles in bounded memory.

Spark's `median` and `percentile` collect every distinct value of a group in one task. This module
instead finds the target ranks by iteratively refining bounded-size histograms, which usually takes
two scans and shuffles no input rows. With many groups, the values near each median are ranked
across the cluster. Inputs are scanned more than once, so they should be materialized.
"""

import json
import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    inline,
    lit,
    percentile_approx,
    try_element_at,
    when,
)

from gridwear.functions.numbers import map_lookup
from gridwear.operators.joins import join_lookup
from gridwear.operators.ordering import running_totals
from gridwear.sources.scratch import materialize, create_local_df

# Initial histogram buckets per factor of e; fewer than 400,000 buckets cover all doubles.
LOG_RESOLUTION = 128
# Sub-buckets per bucket in each refinement scan; three scans isolate individual doubles.
REFINEMENT_FACTOR = 65_536
MAX_DRIVER_GROUPS = 100
# Average initial buckets allowed per group on the driver; covers 14 orders of magnitude.
BUCKETS_PER_GROUP = 4096

_RANGES_SCHEMA = "map<string, array<struct<least: double, most: double>>>"


class Histogram(NamedTuple):
    """Sorted, disjoint buckets, each with its minimum value, maximum value and row count."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray

    def around(self, probability: float) -> tuple[int, int, float]:
        """Return the bucket indices of a quantile's two adjacent ranks and the fraction between."""
        position = Fraction(str(probability)) * (int(self.rows.sum()) - 1)
        ranks = math.floor(position), math.ceil(position)
        return *np.searchsorted(self.rows.cumsum(), ranks, side="right"), float(
            position % 1
        )

    def quantile(self, probability: float) -> float:
        """Return a linearly interpolated quantile, exact if its buckets each hold a single value."""
        lower_idx, upper_idx, fraction = self.around(probability)
        lower = float(self.low[lower_idx])
        upper = float(self.low[upper_idx])
        return lower if lower == upper else lower + fraction * (upper - lower)


def _select_non_null_values(df: DataFrame, group: Column, value: Column) -> DataFrame:
    values = df.select(group.cast("string"), value.cast("double")).toDF(
        "group", "value"
    )
    return values.dropna()


def _count_buckets(values: DataFrame, *bucket_exprs: str) -> DataFrame:
    return values.groupBy("group", *map(expr, bucket_exprs)).agg(
        expr("min(value) AS low"), expr("max(value) AS high"), expr("count(*) AS rows")
    )


def _build_initial_buckets(values: DataFrame) -> DataFrame:
    return _count_buckets(
        values, "signum(value)", f"rint(ln(abs(value)) * {LOG_RESOLUTION})"
    )


def _fetched(buckets: DataFrame) -> pd.DataFrame:
    return buckets.toArrow().select(["group", *Histogram._fields]).to_pandas()


def _subdivide_buckets(values: DataFrame, buckets: pd.DataFrame) -> pd.DataFrame:
    """Split the given buckets into finer sub-buckets in a single scan."""
    ranges = {
        group: [
            {"least": low, "most": high}
            for low, high in zip(group_buckets.low, group_buckets.high, strict=True)
        ]
        for group, group_buckets in buckets.sort_values(
            "rows", ascending=False
        ).groupby("group", sort=False)
    }
    group_ranges = try_element_at(
        from_json(lit(json.dumps(ranges)), _RANGES_SCHEMA), "group"
    )
    in_range = values.select("*", inline(group_ranges)).where(
        "value BETWEEN least AND most"
    )
    sub_bucket_expr = f"floor((value - least) / (most - least) * {REFINEMENT_FACTOR})"
    return _fetched(_count_buckets(in_range, "least", sub_bucket_expr))


def histograms(
    df: DataFrame,
    group: Column,
    value: Column,
    select_buckets: Callable[[Histogram], Sequence[int]] = lambda histogram: [],
) -> dict[str, Histogram]:
    """Build histograms for a small number of groups, keyed by the group cast to string.

    Nulls and NaNs are ignored. Buckets have a relative width under 1%. `select_buckets` returns
    the indices of buckets to refine; refinement repeats until each selected bucket holds a single
    distinct value.
    """
    values = _select_non_null_values(df, group, value)
    return _refine_histograms(
        values, _fetched(_build_initial_buckets(values)), select_buckets
    )


def _refine_histograms(
    values: DataFrame,
    buckets: pd.DataFrame,
    select_buckets: Callable[[Histogram], Sequence[int]],
) -> dict[str, Histogram]:
    while True:
        group_histograms, selected_indices = {}, []
        for key, group_buckets in buckets.sort_values("low").groupby("group"):
            group_histograms[key] = Histogram(
                *(group_buckets[name].to_numpy() for name in Histogram._fields)
            )
            selected_indices.extend(
                group_buckets.index[select_buckets(group_histograms[key])]
            )
        needs_refinement = buckets.index.isin(selected_indices) & (
            buckets.low < buckets.high
        )
        if not needs_refinement.any():
            return group_histograms
        sub_buckets = _subdivide_buckets(values, buckets[needs_refinement])
        if sub_buckets.rows.sum() != buckets.rows[needs_refinement].sum():
            raise ValueError(
                "the rows changed between two scans; materialize the frame first"
            )
        buckets = pd.concat(
            [buckets[~needs_refinement], sub_buckets], ignore_index=True
        )


def quantiles_by_group(
    df: DataFrame, group: Column, value: Column, probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles for a few groups, keyed by the group as a string."""

    def select_buckets(histogram: Histogram) -> list[int]:
        return [bucket for p in probabilities for bucket in histogram.around(p)[:2]]

    group_histograms = histograms(df, group, value, select_buckets)
    return {
        key: [hist.quantile(p) for p in probabilities]
        for key, hist in group_histograms.items()
    }


def quantiles(
    df: DataFrame, value: Column, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute linearly interpolated quantiles over all rows; each is None if there are no values."""
    group_quantiles = quantiles_by_group(df, lit("all"), value, probabilities)
    return group_quantiles.get("all", [None] * len(probabilities))


def median(df: DataFrame, value: Column) -> float | None:
    """Return the exact median over all rows, or None if there are no values."""
    return quantiles(df, value, [0.5])[0]


def _distances_from_median(histogram: Histogram) -> tuple[Histogram, list[int]]:
    """Return a histogram of minimum distances to the median, and the buckets to refine for MAD."""
    lower_idx, upper_idx, _ = histogram.around(0.5)
    median_low = histogram.low[lower_idx]
    median_high = histogram.high[upper_idx]
    if (histogram.low == histogram.high)[[lower_idx, upper_idx]].all():
        median_low = median_high = histogram.quantile(0.5)
    min_distance = np.maximum(
        np.maximum(histogram.low - median_high, median_low - histogram.high), 0
    )
    max_distance = np.maximum(histogram.high - median_low, median_high - histogram.low)
    lower, upper = (
        Histogram(
            np.sort(distance), np.sort(distance), histogram.rows[np.argsort(distance)]
        )
        for distance in (min_distance, max_distance)
    )
    mad_low = lower.low[lower.around(0.5)[0]]
    mad_high = upper.low[upper.around(0.5)[1]]
    return lower, [
        lower_idx,
        upper_idx,
        *np.flatnonzero((min_distance <= mad_high) & (max_distance >= mad_low)),
    ]


def median_and_mad(df: DataFrame, value: Column) -> tuple[float | None, float | None]:
    """Compute the exact median and median absolute deviation (MAD) from the same scans."""
    group_histograms = histograms(
        df, lit("all"), value, lambda h: _distances_from_median(h)[1]
    )
    if not group_histograms:
        return None, None
    return group_histograms["all"].quantile(0.5), _distances_from_median(
        group_histograms["all"]
    )[0].quantile(0.5)


def group_median(df: DataFrame, group: str, value: str) -> Column:
    """Return a column that maps each row's `group` to that group's median in `df`.

    `group` must be low-cardinality by construction, such as horizons or column names.
    """
    group_quantiles = quantiles_by_group(df, col(group), col(value), [0.5])
    medians = {key: median_value for key, (median_value,) in group_quantiles.items()}
    return map_lookup(col(group).cast("string"), medians).cast("double")


def approximate_quantiles(
    df: DataFrame, value: Column, probabilities: Sequence[float]
) -> list[float | None]:
    """Estimate quantiles in one scan; each is an observed value within 0.01% of the target rank."""
    estimates = df.agg(percentile_approx(value, list(probabilities))).first()[0]
    return estimates or [None] * len(probabilities)


def _find_median_ranges(buckets: DataFrame) -> DataFrame:
    """Return each group's `size`, the range of its median buckets, and the row count `below` it."""
    group_window = Window.partitionBy("group")
    size = col("size")
    below = col("below")
    cumulative_rows = F.sum("rows").over(group_window.orderBy("low"))
    return (
        buckets.withColumns(
            {
                "size": F.sum("rows").over(group_window),
                "below": cumulative_rows - col("rows"),
            }
        )
        .where((below + col("rows") >= size / 2) & (below < (size + 1) / 2))
        .groupBy("group", "size")
        .agg(
            F.min("low").alias("least"),
            F.max("high").alias("most"),
            F.min(below).alias("below"),
        )
    )


def _medians_by_ranking(values: DataFrame, buckets: DataFrame) -> DataFrame:
    candidates = join_lookup(values, _find_median_ranges(buckets), ["group"]).where(
        "value BETWEEN least AND most"
    )
    counts = candidates.groupBy("group", "size", "below", "value").count()
    ranked = running_totals(counts, ["group"], ["value"], {"rank": col("count")})

    def value_at(rank: Column) -> Column:
        return F.min(when(col("below") + col("rank") >= rank, col("value")))

    size = col("size")
    median_value = (value_at(size / 2) + value_at((size + 1) / 2)) / 2
    return ranked.groupBy("group").agg(
        F.max(size).alias("values"), median_value.alias("median")
    )


def medians_by_group(
    df: DataFrame, group: str, value: str, few: int = MAX_DRIVER_GROUPS
) -> DataFrame:
    """Compute the count (`values`) and exact `median` for any number of non-null string groups.

    Up to `few` groups are refined on the driver if their buckets fit; otherwise values are ranked
    across the cluster. The initial histogram gives the group count, so no separate count is needed.
    The result is local or materialized, so it is cheap to reuse.
    """
    values = _select_non_null_values(df, col(group), col(value))
    max_buckets = few * BUCKETS_PER_GROUP
    initial_buckets = materialize(
        _build_initial_buckets(values).select("group", *Histogram._fields)
    )
    buckets = _fetched(initial_buckets.limit(max_buckets + 1))
    if len(buckets) > max_buckets or buckets["group"].nunique() > few:
        return materialize(
            _medians_by_ranking(values, initial_buckets).withColumnRenamed(
                "group", group
            )
        )
    group_histograms = _refine_histograms(
        values, buckets, lambda histogram: [*histogram.around(0.5)[:2]]
    )
    medians = [
        (key, int(hist.rows.sum()), hist.quantile(0.5))
        for key, hist in group_histograms.items()
    ]
    return create_local_df(
        df.sparkSession, medians, f"{group} string, values bigint, median double"
    )
