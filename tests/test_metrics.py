"""Tests for data splits, and for ranking metrics against brute-force pairwise references."""

import numpy as np
import pandas as pd
import pytest

from gridwear.models import metrics, splits
from gridwear.sources.scratch import materialize
from tests import brute_force

pytestmark = pytest.mark.usefixtures("many_blocks")


@pytest.fixture(scope="module")
def scored() -> pd.DataFrame:
    """Return groups with continuous, heavily tied and constant scores, plus one with no failures."""
    rng, size = np.random.default_rng(7), 1500
    scores = {
        "continuous": rng.random(size),
        "tied": np.where(rng.random(size) < 1 / 3, 0.5, rng.random(size).round(1)),
        "equal": np.full(size, 0.2),
    }
    groups = [
        pd.DataFrame(
            {
                "model": model,
                "pof": pof,
                "duration_days": np.minimum(rng.integers(1, 200, size) ** 2, 21_900),
                "event": (rng.random(size) < pof).astype("int32"),
            }
        )
        for model, pof in scores.items()
    ]
    return pd.concat(
        [*groups, groups[0][:5].assign(model="healthy", event=0)], ignore_index=True
    )


def test_auc_and_average_precision_match_brute_force(spark, scored):
    labelled_df = spark.createDataFrame(scored.rename(columns={"event": "label"}))
    by_model = {
        row.model: row[-2:]
        for row in metrics.compute_ranking_metrics(labelled_df, ["model"]).collect()
    }
    assert by_model.pop("healthy") == (None, None)
    for model, actual in by_model.items():
        pdf = scored[scored.model == model]
        expected = brute_force.auc(pdf.event, pdf.pof), brute_force.average_precision(
            pdf.event, pdf.pof
        )
        assert actual == pytest.approx(expected)


def test_labels_at_horizon_boundary(frame):
    df = frame(
        "duration_days bigint, event int", [(360, 1), (360, 0), (361, 1), (361, 0)]
    )
    assert [row.label for row in splits.label_by_horizon(df, [12]).collect()] == [
        1,
        None,
        0,
        0,
    ]


def test_stratified_split_is_exact_unbiased_and_independent_of_partitioning(frame):
    labels = [0] * 2001 + [1] * 37 + [None] * 5
    df = frame(
        "asset_id string, label int",
        [(f"{i:05d}", label) for i, label in enumerate(labels)],
    )
    split = sorted(splits.stratified_split(df).collect())
    assert sorted(splits.stratified_split(df.repartition(5)).collect()) == split
    is_test = [row.is_test for row in split]
    assert (sum(is_test[:2001]), sum(is_test[2001:2038]), is_test[2038:]) == (
        600,
        11,
        [None] * 5,
    )
    assert 250 < sum(is_test[:1000]) < 350


@pytest.mark.parametrize(
    ("size", "folds"), [(3, [None] * 3), (9, [None] * 3 + [1, 1, 2, 2, 3, 3])]
)
def test_expanding_window_folds_are_equal_sized_trailing_blocks(spark, size, folds):
    actual = sorted(
        splits.assign_expanding_window_folds(spark.range(size), order=["id"]).collect()
    )
    assert [row.test_fold for row in actual] == folds
