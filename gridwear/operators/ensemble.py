"""Maintain the latest delivered model scores and blend them into an ensemble."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from gridwear.functions.numbers import bin_by_lower_bounds
from gridwear.functions.text import is_not_blank, normalize_id
from gridwear.sources.schemas import SCORE_HORIZONS

HORIZON_MONTHS = (12, 36, 60)
SCORE_KEY = ("asset_id", "model_name", "horizon_months")

# Weight of each model family in the blended hazard.
MODEL_WEIGHTS = {"cox": 0.10, "weibull": 0.15, "forest": 0.25, "boost": 0.50}
# Delivered models by family. Models in the same family are averaged.
DELIVERED_MODELS = {
    "cox": ("cox",),
    "weibull": ("weibull",),
    "forest": ("forest",),
    "boost": ("boost_a", "boost_b"),
}
# Survival probabilities are clipped to these bounds so that no model predicts exactly 0 or 1.
SURVIVAL_CLIP_BOUNDS = (0.000001, 0.999999)
# Minimum health score for each class.
HEALTH_CLASS_THRESHOLDS = {"Excellent": 80, "Good": 60, "Moderate": 40, "Critical": 0}

ENSEMBLE_COLUMNS = {
    **{f"pof_{months}m": "double" for months in HORIZON_MONTHS},
    "health_score": "double",
    "health_class": "string",
}


def _newest(
    runs_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return, per key, a `scores` array with each column's latest valid value and its timestamp.

    A first aggregation breaks ties. That leaves only fixed-width buffers, so Spark can use hash
    aggregation; taking the max of (timestamp, value) structs would force sort-based aggregation.
    """
    max_valid_aggs = [
        F.max(when(col(c).between(0, 1), col(c))).alias(c) for c in columns
    ]
    timestamps = {name: when(isnotnull(name), col("scored_at")) for name in columns}
    latest_aggs = [
        struct(
            max_by(name, timestamp).alias("pof"), F.max(timestamp).alias("scored_at")
        )
        for name, timestamp in timestamps.items()
    ]
    per_run_df = runs_df.groupBy(*keys, "scored_at").agg(*max_valid_aggs)
    return per_run_df.groupBy(*keys).agg(array(*latest_aggs).alias("scores"))


def get_latest_scores(
    runs_df: DataFrame, horizons: Sequence[int] = SCORE_HORIZONS
) -> DataFrame:
    """Return the latest valid probability per asset, model and horizon, the largest on ties.

    Runs are aggregated in wide format, with all horizons in one row, and unpivoted afterwards.
    An asset has about one row per run and model, so map-side aggregation would save little. One
    repartition by asset serves both aggregations and any downstream per-asset step.
    """
    keys = ["asset_id", "model_name"]
    raw_id = col("asset_id")
    normalized_df = runs_df.filter(is_not_blank(raw_id)).withColumn(
        "asset_id", normalize_id(raw_id)
    )
    return (
        _newest(
            normalized_df.repartition("asset_id"),
            keys,
            [f"pof_{months}m" for months in horizons],
        )
        .select(*keys, posexplode_outer("scores").alias("slot", "score"))
        .withColumn("horizon_months", lit(list(horizons))[col("slot")])
        .select(*SCORE_KEY, "score.*")
        .dropna(subset="pof")
    )


def merge_scores(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge two score tables, keeping the latest per key. Idempotent and order-independent."""
    latest_df = _newest(existing_df.unionByName(incoming_df), SCORE_KEY, ["pof"])
    return latest_df.select(*SCORE_KEY, inline("scores"))


def side_by_side(scores_df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Pivot scores to one row per asset, with a column like `cox_12m` per model and horizon."""
    model = col("model_name")
    horizon = col("horizon_months")
    pof = col("pof")
    return scores_df.groupBy("asset_id").agg(
        *(
            F.max(when((horizon == months) & (model == name), pof)).alias(
                f"{name}_{months}m"
            )
            for names in DELIVERED_MODELS.values()
            for name in names
            for months in horizons
        )
    )


def cumulative_hazard(pof: Column) -> Column:
    """Convert a probability of failure to a cumulative hazard, -ln(survival)."""
    low, high = map(lit, SURVIVAL_CLIP_BOUNDS)
    return when(pof.isNotNull(), -log(least(greatest(1 - pof, low), high)))


def _weighted_sum(terms: Sequence[tuple[Column, float]]) -> tuple[Column, Column]:
    """Return the weighted sum of the non-null terms and the sum of their weights."""
    total = sum(coalesce(weight * term, lit(0.0)) for term, weight in terms)
    return total, sum(weight * term.isNotNull().cast("int") for term, weight in terms)


def blend_hazards(
    df: DataFrame,
    horizons: Sequence[int] = HORIZON_MONTHS,
    weights: Mapping[str, float] = MODEL_WEIGHTS,
    *,
    renormalize: bool = False,
    monotone: bool = False,
) -> DataFrame:
    """Add `pof_12m` etc. from a weighted sum of the hazards derived from columns like `cox_12m`.

    A missing model adds no hazard, which lowers the result unless `renormalize` is set. Horizons
    are blended independently; `monotone` makes the probabilities non-decreasing across horizons.
    """
    # Use temporary columns: inlining the hazards generates a method too large for JVM compilation.
    model_columns = [f"{family}_{months}m" for months in horizons for family in weights]
    hazards = {
        f"_hazard_{name}": cumulative_hazard(col(name)) for name in model_columns
    }
    blended, previous_pof = {}, lit(None)
    for months in sorted(horizons):
        hazard, total_weight = _weighted_sum(
            [(col(f"_hazard_{family}_{months}m"), w) for family, w in weights.items()]
        )
        pof = 1 - exp(-(hazard / total_weight if renormalize else hazard))
        pof = when(total_weight > 0, greatest(pof, previous_pof) if monotone else pof)
        blended[f"pof_{months}m"], previous_pof = pof, coalesce(pof, previous_pof)
    return df.withColumns(hazards).withColumns(blended).drop(*hazards)


def with_health_score(df: DataFrame) -> DataFrame:
    """Add `health_score`, which decays from 100 as `pof_12m` rises, and `health_class`."""
    scored_df = df.withColumn("health_score", bround(100 * exp(-2 * col("pof_12m")), 1))
    health_class = bin_by_lower_bounds(
        col("health_score"), HEALTH_CLASS_THRESHOLDS, "Unknown"
    )
    return scored_df.withColumn("health_class", health_class)


def build_hazard_ensemble(scores_df: DataFrame, **blend_options) -> DataFrame:
    """Blend the delivered models into one row per scored asset, with health score and class."""
    family_means = {
        f"{family}_{months}m": try_divide(
            *_weighted_sum([(col(f"{name}_{months}m"), 1) for name in names])
        )
        for family, names in DELIVERED_MODELS.items()
        for months in HORIZON_MONTHS
        if len(names) > 1
    }
    blended_df = blend_hazards(
        side_by_side(scores_df, HORIZON_MONTHS).withColumns(family_means),
        **blend_options,
    )
    return with_health_score(blended_df).select("asset_id", *ENSEMBLE_COLUMNS)
