"""Tests for the survival forest's nodes, scores and feature importances."""

from dataclasses import replace

import numpy as np
import pytest
from gridwear.models import importance
from gridwear.models.design import encode
from tests import lifetimes

NUM_TREES = 30


@pytest.fixture(scope="module")
def planted(spark):
    return lifetimes.make_synthetic_design(spark, 2000)


def test_permuted_values_form_uncorrelated_permutation(frame, many_blocks):
    assets = frame(
        "asset_id string, values int", [(str(index), index) for index in range(500)]
    )
    pairs = importance.with_permuted_values(assets, size=500, seed=1).toPandas()
    assert sorted(pairs.donated) == list(range(500))
    assert abs(pairs["values"].corr(pairs.donated)) < 0.15


def test_importances_are_normalized_before_comparison(frame):
    forest_df = frame(
        "feature string, importance double",
        [("a", 0.2), ("b", -0.1), ("c", None), ("d", -0.2)],
    )
    shap_df = frame(
        "feature string, mean_abs_shap double",
        [("a", 1.0), ("b", 0.5), ("c", 4.0), ("d", 0.0)],
    )
    comparison_df = importance.compare_importances(forest_df, shap_df, top=2)
    ranking_df = comparison_df.select(
        "feature", "listed", "mean_scaled", "overall_rank"
    )
    assert sorted(ranking_df.collect()) == [
        ("a", True, 0.625, 1),
        ("b", True, -0.25, 3),
        ("c", True, 0.5, 2),
        ("d", False, 0, None),
    ]
