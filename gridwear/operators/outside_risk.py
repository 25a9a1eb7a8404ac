"""Risk assessment from external probability (PoF) and consequence (CoF) of failure scores.

The inputs have `asset_id` and `score` columns and may contain multiple rows per asset. No score
takes precedence: every combination of an asset's rows is assessed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    sequence,
)

from gridwear.functions.numbers import bin_by_upper_bounds, map_lookup
from gridwear.operators.joins import many_to_many_join, salted_join
from gridwear.operators.quantiles import medians_by_group, quantiles
from gridwear.session import run_in_parallel
from gridwear.sources.scratch import materialize

FACT_ATTRIBUTES = ("maintenance_count", "brand")

# Upper percentile bounds for low, medium and high risk, then the critical and unknown labels.
CLASS_PERCENTILES = {"Düşük": 0.5, "Orta": 0.8, "Yüksek": 0.95}
HIGHEST_CLASS = "Kritik"
UNKNOWN_CLASS = "Bilinmiyor"

# Risk matrix: the upper bound of each band, and one row of classes per PoF band.
POF_BAND_THRESHOLDS = {"Low": 0.25, "Medium": 0.50, "High": 0.75}
COF_BAND_THRESHOLDS = {"Low": 1, "Medium": 2, "High": 3}
HIGHEST_POF_BAND = "Very High"
HIGHEST_COF_BAND = "Critical"
RISK_MATRIX = {
    "Low": ("Low", "Low", "Medium", "Medium"),
    "Medium": ("Low", "Medium", "High", "High"),
    "High": ("Medium", "High", "High", "Critical"),
    "Very High": ("Medium", "High", "Critical", "Critical"),
}

COPIES_PER_CHUNK = 10_000


def _deduplicate_with_counts(**score_dfs: DataFrame) -> list[DataFrame]:
    """Deduplicate each input, with row counts in `copies`, so duplicates are joined only once."""

    def deduplicate(name: str, scores: DataFrame) -> DataFrame:
        grouped = scores.groupBy("asset_id", col("score").alias(name))
        return materialize(grouped.agg(count("*").alias("copies")))

    return run_in_parallel(
        score_dfs["pof"].sparkSession,
        [partial(deduplicate, *item) for item in score_dfs.items()],
    )


def _join_with_counts(deduplicated: DataFrame, other: DataFrame, how: str) -> DataFrame:
    other = other.withColumnRenamed("copies", "other_copies")
    joined = many_to_many_join(deduplicated, other, ["asset_id"], how)
    copies = col("copies") * coalesce("other_copies", lit(1))
    return joined.withColumn("copies", copies).drop("other_copies")


def _explode_copies(deduplicated: DataFrame) -> DataFrame:
    """Replicate each row `copies` times, splitting large counts across tasks."""
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(COPIES_PER_CHUNK))
    chunks = deduplicated.withColumn("_start", explode(chunk_starts))
    chunk_size = least(col("copies") - col("_start"), lit(COPIES_PER_CHUNK))
    # Set the partition count explicitly, or Spark would base it on the small pre-explode input.
    num_partitions = deduplicated.sparkSession.sparkContext.defaultParallelism
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop("copies", "_start", "_copy")
    )


def assess_risk(
    pof: DataFrame, cof: DataFrame, static: DataFrame | None, master: DataFrame
) -> DataFrame:
    """Compute risk for assets with both scores, adding asset attributes and a percentile class."""
    attributes = master.select(
        "asset_id", "asset_type", "age_days", "fault_count", *FACT_ATTRIBUTES
    )
    static = pof.limit(0) if static is None else static
    pof, cof, static = _deduplicate_with_counts(pof=pof, cof=cof, static_score=static)
    rows = materialize(
        _join_with_counts(_join_with_counts(pof, cof, "inner"), static, "left")
    )
    rows = salted_join(rows, attributes, ["asset_id"])
    rows = rows.withColumn("risk_score", bround(col("pof") * col("cof"), 6))
    rows = materialize(_explode_copies(rows))
    risk = col("risk_score")
    risk_quantiles = quantiles(rows, risk, list(CLASS_PERCENTILES.values()))
    thresholds = dict(zip(CLASS_PERCENTILES, risk_quantiles, strict=True))
    return rows.withColumn(
        "risk_class",
        bin_by_upper_bounds(risk, thresholds, HIGHEST_CLASS, UNKNOWN_CLASS),
    )


def summarize_by_type(assessed: DataFrame) -> DataFrame:
    """Return the row count and the mean, median, min and max risk per non-null asset type."""
    with_asset_type = assessed.dropna(subset="asset_type")
    summary = with_asset_type.groupBy("asset_type").agg(
        count("*").alias("row_count"),
        avg("risk_score").alias("mean_risk"),
        F.min("risk_score").alias("min_risk"),
        F.max("risk_score").alias("max_risk"),
    )
    medians = medians_by_group(with_asset_type, "asset_type", "risk_score")
    return summary.join(medians, "asset_type", "left").select(
        "asset_type",
        "row_count",
        "mean_risk",
        col("median").alias("median_risk"),
        "min_risk",
        "max_risk",
    )


def classify_by_risk_matrix(pof: DataFrame, cof: DataFrame) -> DataFrame:
    """Assign each asset its bands and class in the fixed risk matrix, regardless of other assets."""
    class_by_cell = {
        f"{pof_band}/{cof_band}": matrix_class
        for pof_band, row in RISK_MATRIX.items()
        for cof_band, matrix_class in zip(
            (*COF_BAND_THRESHOLDS, HIGHEST_COF_BAND), row, strict=True
        )
    }
    banded = _join_with_counts(
        *_deduplicate_with_counts(pof=pof, cof=cof), "inner"
    ).withColumns(
        {
            "pof_band": bin_by_upper_bounds(
                col("pof"), POF_BAND_THRESHOLDS, HIGHEST_POF_BAND
            ),
            "cof_band": bin_by_upper_bounds(
                col("cof"), COF_BAND_THRESHOLDS, HIGHEST_COF_BAND
            ),
        }
    )
    cell_key = concat("pof_band", lit("/"), "cof_band")
    return _explode_copies(
        banded.withColumn("matrix_class", map_lookup(cell_key, class_by_cell))
    )
