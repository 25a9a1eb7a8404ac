"""Tests for the boosted classifiers and their SHAP explanations."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col
from gridwear.models import leakage, shap
from gridwear.models.binning import fit_binning
from gridwear.models.design import encode
from tests import brute_force, lifetimes


@pytest.fixture(scope="module")
def planted(spark):
    return lifetimes.make_synthetic_design(spark, 2000)


@pytest.fixture(scope="module")
def labelled(planted):
    return planted[0].rows.withColumns(
        {"label": col("event"), "values": planted[0].values()}
    )


def test_bins_are_equal_frequency_and_preserve_narrow_range_feature(spark):
    assets_df = spark.range(2000).selectExpr(
        "string(id) AS asset_id",
        "38.1D + id / 20000 AS latitude",
        "hash(id) / 1e9D AS noise",
        "int(id >= 1000) AS event",
        "id + 1 AS duration_days",
    )
    design = encode(assets_df, ["noise", "latitude"], [])
    features_df = design.rows.select(design.values().alias("values"))
    bins = fit_binning(features_df, max_bins=8).bins(
        np.stack(features_df.toPandas()["values"])
    )
    assert np.bincount(bins[:, 1]).tolist() == [250] * 8
    top_feature = (
        leakage.audit_leakage(design, trees=3).where("importance_rank = 1").first()
    )
    assert (top_feature.feature, top_feature.importance) == ("latitude", 1)


def test_attributions_are_computed_once_for_rows_between_same_thresholds():
    lookup_sizes = []

    class SpyArray(np.ndarray):
        def take(self, indices, axis):
            lookup_sizes.append(len(indices))
            return np.asarray(self).take(indices, axis)

    leaf = shap.Leaf(
        2.0,
        {1: shap.PathCondition(3, 6, 0.25), 0: shap.PathCondition(high=4, share=0.5)},
    )
    table = shap._build_attribution_table(leaf)
    values = np.indices((10, 10, 3), float).reshape(3, -1).T
    condition_bitmask = np.isin(values[:, 1], [4, 5, 6]) + 2 * (values[:, 0] <= 4)
    actual = shap._compute_attributions([(leaf.path, table.view(SpyArray))], values)
    assert (
        np.array_equal(actual[:, [1, 0]], table.T[condition_bitmask])
        and not actual[:, 2].any()
    )
    assert lookup_sizes == [3 * 2]


def test_leakage_audit_detects_feature_derived_from_label(planted):
    design, pdf = planted
    leaky_df = design.rows.drop(*design.columns).withColumn("healthy", 1 - col("event"))
    audit_df = leakage.audit_leakage(
        encode(leaky_df, ["load", "care", "healthy"], []), trees=2
    )
    actual = audit_df.toPandas().set_index("feature")
    metrics = actual.loc[
        "healthy", ["abs_corr", "auc_power", "importance", "importance_rank"]
    ]
    assert metrics.tolist() == pytest.approx([1, 1, 1, 1])
    assert actual.auc_power["care"] == pytest.approx(
        1 - brute_force.auc(pdf.event, pdf.care)
    )
    assert actual.abs_corr["care"] == pytest.approx(-pdf.care.corr(pdf.event))
    assert not actual.corr_suspect["care"] and not actual.auc_suspect["care"]
