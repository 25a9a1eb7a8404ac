"""Exact SHAP values for a boosted classifier's log-odds (Lundberg et al. 2020).

The number of features a leaf depends on is bounded by the tree depth, and each matters only through
whether the row satisfies its path condition. Each leaf's attributions can therefore be precomputed
in a small lookup table, which reduces explaining a batch of rows to table lookups.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, desc, lit, log, posexplode

from gridwear.errors import FitError
from gridwear.models.arrays import matrix_to_arrays, arrays_to_matrix
from gridwear.models.boosting import Tree
from gridwear.models.classifiers import Classifier
from gridwear.models.design import Design
from gridwear.models.horizons import default_boosters, fit_horizons
from gridwear.sources.scratch import materialize

ATTRIBUTION_SCHEMA = (
    "asset_id string, feature string, x double, shap_value double, base_value double, "
    "log_odds double, mean_abs_shap double"
)


class PathCondition(NamedTuple):
    """A feature's interval (low, high] on a decision path, and the cover fraction of its splits."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's log-odds contribution and its path conditions, keyed by feature index."""

    log_odds: float
    path: dict[int, PathCondition]


def extract_leaves(classifier: Classifier) -> list[Leaf]:
    """Return the leaves of all trees, plus the initial log-odds as a leaf with an empty path."""

    def traverse(
        tree: Tree, node: int, path: dict[int, PathCondition]
    ) -> Iterator[Leaf]:
        left = 2 * node + 1
        if node >= len(tree.feature):
            yield Leaf(tree.value[node], path)
        elif (feature := int(tree.feature[node])) < 0:
            yield from traverse(tree, left, path)
        else:
            low, high, cover = path.get(feature, PathCondition())
            ranges = (low, min(high, tree.cut[node])), (max(low, tree.cut[node]), high)
            for child, bounds in enumerate(ranges, left):
                condition = PathCondition(
                    *bounds, cover * tree.rows[child] / tree.rows[node]
                )
                # A symmetric tree may have nodes with no training rows; they contribute nothing.
                if condition.share:
                    yield from traverse(tree, child, {**path, feature: condition})

    leaves = (leaf for tree in classifier.trees for leaf in traverse(tree, 0, {}))
    return [Leaf(classifier.start, {}), *leaves]


def compute_base_value(leaves: Sequence[Leaf]) -> float:
    """Compute the expected log-odds when no feature is known."""
    return sum(
        leaf.log_odds * math.prod(c.share for c in leaf.path.values())
        for leaf in leaves
    )


def _build_attribution_table(leaf: Leaf) -> np.ndarray:
    """Tabulate a leaf's attribution to each path feature for every set of satisfied conditions.

    A Shapley value is the expected marginal contribution when every other feature is known with
    probability t, integrated over t from 0 to 1. The integrand is a polynomial in t, so Gaussian
    quadrature is exact.
    """
    depth = len(leaf.path)
    cover = np.array([condition.share for condition in leaf.path.values()])
    satisfied = (np.arange(1 << depth)[:, None] >> np.arange(depth)) & 1
    nodes, weights = np.polynomial.legendre.leggauss(depth)
    factors = cover + (nodes[:, None, None] + 1) / 2 * (satisfied - cover)
    integrals = np.tensordot(
        weights / 2, factors.prod(axis=2, keepdims=True) / factors, axes=1
    )
    return (leaf.log_odds * (satisfied - cover) * integrals).T


def _compute_attributions(
    lookups: Sequence[tuple[dict, np.ndarray]], values: np.ndarray
) -> np.ndarray:
    """Compute SHAP values for a feature matrix from each leaf's path and lookup table.

    Rows on the same side of every split have identical attributions, so they are deduplicated.
    """
    if not lookups:
        return np.zeros(values.shape)
    thresholds = [{math.inf} for _ in values.T]
    for path, _ in lookups:
        for feature, (low, high, _) in path.items():
            thresholds[feature] |= {low, high}
    bins = np.column_stack(
        [np.searchsorted(sorted(t), v) for t, v in zip(thresholds, values.T)]
    )
    row_keys = bins.view(f"V{bins[0].nbytes}").ravel()
    _, unique_idx, inverse_idx = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    features = np.ascontiguousarray(values[unique_idx].T)

    @cache
    def is_in_range(feature: int, low: float, high: float) -> np.ndarray:
        return ((features[feature] > low) & (features[feature] <= high)).view(np.uint8)

    totals = np.zeros(features.shape)
    for path, table in lookups:
        bitmask = 0
        for feature, (low, high, _) in reversed(path.items()):
            bitmask = bitmask + bitmask + is_in_range(feature, low, high)
        for feature, attribution in zip(path, table.take(bitmask, axis=1), strict=True):
            totals[feature] += attribution
    return totals.T[inverse_idx]


def _make_shap_udf(leaves: Sequence[Leaf]):
    lookups = [
        (leaf.path, _build_attribution_table(leaf)) for leaf in leaves if leaf.path
    ]

    @arrow_udf("array<double>")
    def shap_values(values: pa.Array) -> pa.Array:
        return matrix_to_arrays(
            _compute_attributions(lookups, arrays_to_matrix(values))
        )

    return shap_values


class ShapExplanation:
    """Materialized SHAP values of a boosted classifier for every row of a design matrix."""

    def __init__(self, design: Design, classifier: Classifier):
        leaves = extract_leaves(classifier)
        self._design = design
        self._base_value = float(compute_base_value(leaves))
        scored_df = design.rows.withColumn(
            "pof", classifier.probability(design.values())
        )
        self._explained = materialize(
            scored_df.select(
                "asset_id",
                design.values().alias("values"),
                _make_shap_udf(leaves)(design.values()).alias("shap"),
                log(col("pof") / (1 - col("pof"))).alias("log_odds"),
            )
        )
        exploded_df = self._explained.select(posexplode("shap").alias("slot", "shap"))
        means = dict(exploded_df.groupBy("slot").agg(avg(F.abs("shap"))).collect())
        self._mean_abs = [
            means[feature_idx] for feature_idx in range(len(design.features))
        ]

    def importance(self) -> DataFrame:
        """Return the features sorted by descending mean absolute SHAP value."""
        importance_df = self._design.table("mean_abs_shap double", self._mean_abs)
        return importance_df.coalesce(1).sortWithinPartitions(
            desc("mean_abs_shap"), "feature"
        )

    def attributions(self) -> DataFrame:
        """Return one row per asset and feature.

        An asset's SHAP values plus the base value sum to its log-odds.
        """
        feature_idx = col("slot")
        exploded_df = self._explained.select(
            "*", posexplode("shap").alias("slot", "shap_value")
        )
        return exploded_df.select(
            "asset_id",
            self._design.describe(feature_idx, "name", "string").alias("feature"),
            col("values")[feature_idx].alias("x"),
            "shap_value",
            lit(self._base_value).alias("base_value"),
            "log_odds",
            lit(self._mean_abs)
            .cast("array<double>")[feature_idx]
            .alias("mean_abs_shap"),
        )


def explain_failure(
    design: Design, months: int = 12, trees: int = 100
) -> ShapExplanation:
    """Fit and explain a horizon's first classifier. Raises `FitError` if the horizon is skipped."""
    name, booster = next(iter(default_boosters(trees).items()))
    fitted = fit_horizons(design, [months], {name: booster}).fitted
    if months not in fitted:
        raise FitError(f"there is no {months}-month classifier to explain")
    return ShapExplanation(design, fitted[months][name])
