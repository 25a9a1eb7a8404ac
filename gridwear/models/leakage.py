"""Detection of features that leak the failure label."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode

from gridwear.models.boosting import Booster
from gridwear.models.classifiers import fit_classifiers
from gridwear.models.collinearity import correlations
from gridwear.models.design import Design
from gridwear.models.importance import rank_features
from gridwear.models.metrics import compute_ranking_metrics
from gridwear.session import run_in_parallel

LEAKAGE_CORRELATION_THRESHOLD = 0.5
LEAKAGE_AUC_THRESHOLD = 0.85
LEAKAGE_RANK_THRESHOLD = 3


def audit_leakage(design: Design, trees: int = 50, depth: int = 3) -> DataFrame:
    """Return one row per feature, with three metrics of how well it predicts `event`.

    A feature is flagged as suspect if it correlates strongly with the label, has a very high
    univariate AUC, or ranks among the most important in a boosted model trained on all features.
    """
    num_features = len(design.features)
    labeled_df = design.rows.withColumn("label", col("event"))

    def compute_correlation() -> np.ndarray:
        return np.abs(correlations(design)[:num_features, -1])

    def compute_auc_power() -> list[float]:
        values_df = labeled_df.select(
            "label", posexplode(design.values()).alias("slot", "x")
        )
        auc = dict(
            compute_ranking_metrics(values_df, ["slot"], "x")
            .select("slot", "auc")
            .collect()
        )
        return [
            max(auc[feature_idx], 1 - auc[feature_idx])
            for feature_idx in range(num_features)
        ]

    def compute_importance() -> np.ndarray:
        train_df = labeled_df.withColumn("values", design.values())
        ((classifier,),) = fit_classifiers(
            [(train_df, [Booster(trees, depth, min_leaf_share=0)])]
        )
        return classifier.gain_shares(num_features)

    if num_features and labeled_df.agg(F.min("label") < F.max("label")).first()[0]:
        metrics = run_in_parallel(
            labeled_df.sparkSession,
            [compute_correlation, compute_auc_power, compute_importance],
        )
    else:
        metrics = [[None] * num_features, [None] * num_features, [0.0] * num_features]
    has_high_corr = coalesce(
        col("abs_corr") > LEAKAGE_CORRELATION_THRESHOLD, lit(False)
    )
    has_high_auc = coalesce(col("auc_power") > LEAKAGE_AUC_THRESHOLD, lit(False))
    rank = rank_features(col("importance"))
    return design.table(
        "abs_corr double, auc_power double, importance double", *metrics
    ).select(
        "feature",
        "abs_corr",
        "auc_power",
        has_high_corr.alias("corr_suspect"),
        has_high_auc.alias("auc_suspect"),
        "importance",
        rank.alias("importance_rank"),
        (has_high_corr | has_high_auc | (rank <= LEAKAGE_RANK_THRESHOLD)).alias(
            "suspect"
        ),
    )
