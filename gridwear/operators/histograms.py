"""Build histogram tables for the distribution charts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from gridwear.functions.numbers import double_lit
from gridwear.operators.joins import join_lookup
from gridwear.operators.quantiles import group_median
from gridwear.sources.scratch import materialize

# Horizons charted from the Cox model because the ensemble does not cover them.
COX_HORIZONS = (3, 6, 24)

_BIN_EDGE_TOLERANCE = 1e-9
_MIN_DENSITY = 1e-12


class _EqualWidthBins:
    """Equal-width bins from `low` to `high`, or a single bin if the bounds are equal."""

    def __init__(self, low: Column, high: Column, count: int):
        self.low, self.width = low, (high - low) / count
        self.count = when(high > low, count).otherwise(1)

    def number_of(self, value: Column) -> Column:
        bin_index = floor(
            try_divide(value - self.low, self.width) + _BIN_EDGE_TOLERANCE
        )
        return least(bin_index + 1, self.count).cast("int")

    def every_number(self) -> Column:
        return explode(sequence(lit(1), self.count))

    def edge(self, bin_no: Column) -> Column:
        return self.low + bin_no * self.width


def build_health_histogram(assets_df: DataFrame, bins: int = 30) -> DataFrame:
    """Count assets per `health_score` bin, with a Gaussian kernel density at each bin's midpoint.

    Scores have one decimal place, so they are pre-aggregated and the kernel is applied to each
    distinct score. The bandwidth follows Scott's rule.
    """
    score = col("health_score")
    bin_no = col("bin_no")
    scores_df = materialize(assets_df.select(score).dropna())
    sample_size, low, high, stddev = scores_df.agg(
        F.count("*"), F.min(score), F.max(score), stddev_samp(score)
    ).first()
    bin_spec = _EqualWidthBins(double_lit(low), double_lit(high), bins)
    bandwidth = double_lit(stddev * sample_size**-0.2 if low != high else None)
    distance = (bin_spec.edge(bin_no - 0.5) - score) / bandwidth
    kernel = exp(-0.5 * distance * distance) / (
        bandwidth * sample_size * math.sqrt(2 * math.pi)
    )
    density = F.sum(col("count") * kernel)
    return (
        scores_df.groupBy(score)
        .count()
        .withColumn("bin_no", bin_spec.every_number())
        .groupBy("bin_no")
        .agg(
            bin_spec.edge(bin_no - 1).alias("lower_edge"),
            bin_spec.edge(bin_no).alias("upper_edge"),
            F.sum(
                (bin_spec.number_of(score) == bin_no).cast("int") * col("count")
            ).alias("assets"),
            when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density"),
        )
    )


def build_pof_histogram(
    scores_df: DataFrame, ensemble_df: DataFrame, bins: int = 50
) -> DataFrame:
    """Count assets per failure probability bin for each reporting horizon, with its median."""
    horizon = col("horizon_months")
    pof = col("pof")
    bin_no = col("bin_no")
    cox_df = scores_df.filter(
        (col("model_name") == "cox") & horizon.isin(*COX_HORIZONS)
    )
    pof_df = materialize(
        cox_df.select(horizon, lit("cox").alias("score_source"), pof)
        .union(ensemble_df.select(lit(12), lit("ensemble"), "pof_12m"))
        .dropna(subset="pof")
    )
    ranges_df = pof_df.groupBy(horizon).agg(
        F.min(pof).alias("low"), F.max(pof).alias("high")
    )
    bin_spec = _EqualWidthBins(col("low"), col("high"), bins)
    group_keys = ("horizon_months", "score_source", "low", "high")
    return (
        join_lookup(pof_df, ranges_df, ["horizon_months"])
        .groupBy(*group_keys, bin_spec.number_of(pof).alias("bin_no"))
        .count()
        .groupBy(*group_keys)
        .agg(map_from_entries(collect_list(struct(bin_no, "count"))).alias("counts"))
        .withColumn("bin_no", bin_spec.every_number())
        .select(
            horizon,
            bin_no,
            "score_source",
            bin_spec.edge(bin_no - 1).alias("lower_edge"),
            bin_spec.edge(bin_no).alias("upper_edge"),
            coalesce(try_element_at("counts", bin_no), lit(0)).alias("assets"),
            group_median(pof_df, "horizon_months", "pof").alias("median_pof"),
        )
    )
