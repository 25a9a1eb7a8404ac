"""Exact ranking metrics for binary classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, try_divide

from gridwear.models.splits import label_by_horizon
from gridwear.operators.ordering import running_totals

MIN_ASSETS_PER_TYPE = 11


def compute_ranking_metrics(
    df: DataFrame, by: Sequence[str], score_col: str = "pof"
) -> DataFrame:
    """Compute `assets`, `positives`, `auc` and `average_precision` for each group.

    Tied scores count half in the AUC, and precision is not interpolated. Labels are counted per
    distinct score and accumulated in descending score order. This avoids pairwise comparisons and,
    unlike MLlib's evaluator, does not bin the scores.
    """
    counts_df = (
        df.dropna(subset=["label", score_col])
        .groupBy(*by, score_col)
        .agg(F.sum("label").alias("hits"), F.sum(1 - col("label")).alias("misses"))
    )
    pos, neg = col("hits"), col("misses")
    ranked_df = running_totals(
        counts_df, by, [desc(score_col)], {"found": pos, "flagged": pos + neg}
    )
    true_pos = col("found").cast("double")
    total_pos, total_neg = F.sum(pos), F.sum(neg)
    num_pairs = total_pos.cast("double") * total_neg
    return ranked_df.groupBy(*by).agg(
        (total_pos + total_neg).alias("assets"),
        total_pos.alias("positives"),
        try_divide(F.sum(neg * (true_pos - pos / 2)), num_pairs).alias("auc"),
        try_divide(F.sum(pos * true_pos / col("flagged")), total_pos).alias(
            "average_precision"
        ),
    )


def auc_by_type(df: DataFrame, by: Sequence[str], score_col: str = "pof") -> DataFrame:
    """Compute the AUC for each asset type that has more than ten assets and both classes."""
    metrics_df = compute_ranking_metrics(
        df.dropna(subset="asset_type"), [*by, "asset_type"], score_col
    )
    is_eligible = (col("assets") >= MIN_ASSETS_PER_TYPE) & isnotnull("auc")
    return metrics_df.filter(is_eligible).drop("average_precision")


def join_labels(scores_df: DataFrame, survival_df: DataFrame) -> DataFrame:
    """Join each published score to its asset type and the label at the score's horizon."""
    labels_df = label_by_horizon(survival_df).select(
        "asset_id", "horizon_months", "asset_type", "label"
    )
    return scores_df.join(labels_df, ["asset_id", "horizon_months"])


def compare_models(scores_df: DataFrame, survival_df: DataFrame) -> DataFrame:
    """Compute ranking metrics for each published model at each horizon."""
    return compute_ranking_metrics(
        join_labels(scores_df, survival_df), ["model_name", "horizon_months"]
    )
