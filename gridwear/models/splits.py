"""Classifier labels and train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, isnotnull, lit, when, xxhash64

from gridwear.models.lifetimes import DAYS_PER_MONTH
from gridwear.operators.ensemble import HORIZON_MONTHS
from gridwear.operators.ordering import with_rank


def horizon_label(months: Column) -> Column:
    """Return 1 if an asset failed within the horizon, 0 if it survived past it, else null."""
    within_horizon = col("duration_days") <= months * DAYS_PER_MONTH
    return when(~within_horizon, 0).when(col("event") == 1, 1)


def label_by_horizon(
    survival_df: DataFrame, horizons: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Return one row per asset and horizon, labeled 1 if it failed by then and 0 if it survived.

    The label is null for assets censored within the horizon.
    """
    exploded_df = survival_df.withColumn("horizon_months", explode(lit(list(horizons))))
    return exploded_df.withColumn("label", horizon_label(col("horizon_months")))


def stratified_split(
    labeled_df: DataFrame,
    by: Sequence[str] = (),
    test_fraction: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """Add `is_test`, true for `test_fraction` of the rows per group and label, to the nearest row.

    Assets are sampled in order of a seeded hash of their ID, so the split does not depend on
    partitioning or row order. Unlabeled rows get null.
    """
    hash_order = [xxhash64(lit(seed), "asset_id"), "asset_id"]
    ranked_df = with_rank(
        labeled_df, "_draw", hash_order, [*by, "label"], with_group_size=True
    )
    is_test = col("_draw") <= col("_draw_total") * test_fraction + 0.5
    split_df = ranked_df.withColumn("is_test", when(isnotnull("label"), is_test))
    return split_df.drop("_draw", "_draw_total")


def assign_expanding_window_folds(
    df: DataFrame,
    num_folds: int = 3,
    by: Sequence[str] = (),
    order: Sequence[str] = ("installed_at", "asset_id"),
) -> DataFrame:
    """Add `row_rank`, `test_fold` and `train_rows` for a backtest without look-ahead bias.

    The last rows of each group, sorted by `order`, form `num_folds` equal-sized test folds. Each
    fold's training set is all preceding rows. Rows before the first fold have a null `test_fold`.
    """
    ranked_df = with_rank(df, "row_rank", order, by, with_group_size=True)
    group_size = col("row_rank_total")
    rank = col("row_rank")
    fold_size = floor(group_size / (num_folds + 1))
    min_train_size = group_size - num_folds * fold_size
    fold_idx = when(
        rank > min_train_size, floor((rank - min_train_size - 1) / fold_size)
    )
    return ranked_df.withColumns(
        {
            "test_fold": (fold_idx + 1).cast("int"),
            "train_rows": min_train_size + fold_idx * fold_size,
        }
    ).drop("row_rank_total")
