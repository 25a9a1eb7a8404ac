"""Feature importance and importance-based feature selection."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from gridwear.models.concordance import concordance
from gridwear.models.forest import SurvivalForest
from gridwear.sources.scratch import materialize

MIN_IMPORTANCE = 0.01
ASSETS_PER_CYCLE = 200

IMPORTANCE_SCHEMA = (
    "feature string, base_concordance double, shuffled_concordance double, importance double, "
    "importance_rank int, selected boolean"
)


def rank_features(value: Column) -> Column:
    """Rank the rows of a per-feature table by descending value, breaking ties by feature name."""
    return row_number().over(Window.orderBy(value.desc_nulls_last(), "feature"))


def select_features(
    importance_df: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    top: int | None = None,
) -> DataFrame:
    """Rank by `importance` and flag the `top` features, or by default those meeting the minimum."""
    importance = col("importance")
    ranked_df = importance_df.withColumn("importance_rank", rank_features(importance))
    is_selected = (
        importance >= min_importance if top is None else col("importance_rank") <= top
    )
    return ranked_df.withColumn("selected", coalesce(is_selected, lit(False)))


def with_permuted_values(assets_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Add `donated`, a pseudo-random permutation of the `values` column across assets.

    Assets are bucketed and ordered by a seeded hash, and each takes the values of the next asset
    in its bucket, wrapping around at the end. Any asset can therefore receive any other's values,
    at the cost of one evenly distributed shuffle.
    """
    asset_hash = xxhash64(lit(seed), "asset_id")
    bucket = pmod(asset_hash, lit(math.ceil(size / ASSETS_PER_CYCLE)))
    window = Window.partitionBy(bucket).orderBy(asset_hash, "asset_id")
    permuted_values = coalesce(
        lead("values").over(window), first("values").over(window)
    )
    return assets_df.withColumn("donated", permuted_values)


def permutation_importance(forest: SurvivalForest, seed: int = 42) -> DataFrame:
    """Compute the drop in concordance at the forest's last horizon when each feature is permuted.

    All features are scored in a single pass. A tree is traversed again only if the asset's decision
    path uses the feature and the permuted value changes that path.
    """
    design = forest.design
    num_features = len(forest.design.features)
    permuted_df = materialize(with_permuted_values(forest.assets, design.size, seed))
    scored_df = forest.table.predict_variants(permuted_df).select(
        "duration_days", "event", "pofs"
    )
    variants_df = materialize(scored_df).select(
        "*", posexplode("pofs").alias("variant", "pof")
    )
    c_index = dict(
        concordance(variants_df, ["variant"]).select("variant", "concordance").collect()
    )
    concordance_df = design.table(
        "base_concordance double, shuffled_concordance double",
        [c_index[0]] * num_features,
        [c_index[feature_idx + 1] for feature_idx in range(num_features)],
    )
    concordance_drop = col("base_concordance") - col("shuffled_concordance")
    return select_features(concordance_df.withColumn("importance", concordance_drop))


def compare_importances(
    forest_df: DataFrame, shap_df: DataFrame, top: int = 15
) -> DataFrame:
    """Compare the `top` forest and SHAP importances, scaling each model's maximum to 1."""
    metrics = {"forest": col("importance"), "shap": col("mean_abs_shap")}
    in_top_n = {model: rank_features(value) <= top for model, value in metrics.items()}
    value_cols, scaled_cols = {}, {}
    for model, metric in metrics.items():
        value_cols[f"{model}_value"] = coalesce(when(in_top_n[model], metric), lit(0.0))
        value = col(f"{model}_value")
        max_value = F.max(value).over(Window.partitionBy())
        scaled_cols[f"{model}_scaled"] = when(
            max_value > 0, value / max_value
        ).otherwise(0.0)
    listed = col("listed")
    return (
        forest_df.join(shap_df, "feature", "left")
        .withColumns({"listed": in_top_n["forest"] | in_top_n["shap"], **value_cols})
        .select("feature", listed, *value_cols)
        .withColumns(scaled_cols)
        .withColumn("mean_scaled", (col("forest_scaled") + col("shap_scaled")) / 2)
        .withColumn(
            "overall_rank",
            when(listed, rank_features(when(listed, col("mean_scaled")))),
        )
    )
