"""Exact quantile binning of features, which provides the candidate split thresholds for trees."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, posexplode, when

from gridwear.operators.ordering import running_totals

# Bin indices must fit in one byte.
MAX_BINS = 256


@dataclass(frozen=True)
class Binning:
    """Ascending thresholds per feature. A value's bin is the number of thresholds below it."""

    thresholds: list[np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Return the bin indices for a matrix with one column per feature."""
        bins = np.zeros(values.shape, np.uint8)
        for feature_idx, thresholds in enumerate(self.thresholds):
            bins[:, feature_idx] = np.searchsorted(thresholds, values[:, feature_idx])
        return bins


def _gap_midpoints(ranges: np.ndarray) -> np.ndarray:
    """Return the midpoints between ascending ranges, kept strictly below the next range."""
    lower, upper = ranges[:-1, 1], ranges[1:, 0]
    return np.minimum(lower / 2 + upper / 2, np.nextafter(upper, -np.inf))


def fit_binnings(
    df: DataFrame, num_tables: int, max_bins: int = MAX_BINS
) -> list[Binning]:
    """Fit bins for several tables at once, given a `values` array and a zero-based `table` index.

    Features are split at their quantiles. Those with at most `max_bins` distinct values get one
    bin per value.
    """
    if max_bins > MAX_BINS:
        raise ValueError(f"a feature cannot have more than {MAX_BINS} bins")
    group_cols = ["table", "slot"]
    values_df = df.select("table", posexplode("values").alias("slot", "value"))
    counts_df = values_df.groupBy(*group_cols, "value").count()
    totals = {"rank": col("count"), "place": lit(1)}
    ranked_df = running_totals(
        counts_df, group_cols, ["value"], totals, with_group_totals=True
    )
    quantile = (col("rank") - col("count") / 2) / col("rank_total")
    is_low_cardinality = col("place_total") <= max_bins
    bin_id = when(is_low_cardinality, col("place")).otherwise(
        floor(quantile * max_bins)
    )
    bounds_df = ranked_df.groupBy(*group_cols, bin_id).agg(
        F.min("value"), F.max("value")
    )
    ranges = [defaultdict(list) for _ in range(num_tables)]
    for table_idx, feature_idx, _, *bounds in sorted(bounds_df.collect()):
        ranges[table_idx][feature_idx].append(bounds)
    return [
        Binning([_gap_midpoints(np.array(bins)) for bins in table.values()])
        for table in ranges
    ]


def fit_binning(df: DataFrame, max_bins: int = MAX_BINS) -> Binning:
    """Fit bins for a single table whose features are in the `values` array column."""
    return fit_binnings(df.withColumn("table", lit(0)), 1, max_bins)[0]
