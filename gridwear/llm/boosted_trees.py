"""Gradient-boosted trees that are fitted on a bounded sample and applied as a column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, sequence

from gridwear.llm.columns import nested_lit

LEARNING_RATE = 0.3
LEAF_L2_PENALTY = 1.0
MAX_SPLITS = 63

_TREES_SCHEMA = (
    "array<struct<features array<int>, cuts array<double>, leaves array<double>>>"
)


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return `MAX_SPLITS` ascending split thresholds for a feature, padded with the max float."""
    unique_values = np.unique(values)
    if len(unique_values) > MAX_SPLITS:
        unique_values = np.unique(np.quantile(values, np.linspace(0, 1, MAX_SPLITS)))
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    return np.pad(
        midpoints, (0, MAX_SPLITS - len(midpoints)), constant_values=np.finfo(float).max
    )


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, in which node n has children 2n + 1 and 2n + 2."""

    depth: int
    trees: list[dict[str, list]]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, trees: int, depth: int
    ) -> "BoostedTrees":
        """Minimize the log loss with Newton boosting, growing each tree level by level."""
        splits = np.array([_compute_split_thresholds(values) for values in samples.T])
        bins = np.column_stack(
            [np.searchsorted(edges, values) for edges, values in zip(splits, samples.T)]
        )
        flat_bins = bins + np.arange(len(splits)) * MAX_SPLITS
        row_indices = np.arange(len(samples))
        margins, fitted_trees = np.zeros(len(samples)), []
        for _ in range(trees):
            probabilities = 1 / (1 + np.exp(-margins))
            derivatives = (labels - probabilities, probabilities * (1 - probabilities))
            node, features, thresholds = np.zeros(len(samples), int), [], []
            for n_nodes in 2 ** np.arange(depth):
                keys = (node[:, None] * splits.size + flat_bins).ravel()
                bin_weights = (values.repeat(len(splits)) for values in derivatives)
                histograms = [
                    np.bincount(keys, weights, n_nodes * splits.size)
                    for weights in bin_weights
                ]
                left_sums = np.reshape(histograms, (2, n_nodes, *splits.shape)).cumsum(
                    axis=-1
                )
                gains = sum(
                    g**2 / (h + LEAF_L2_PENALTY)
                    for g, h in (left_sums, left_sums[..., -1:] - left_sums)
                )
                best_feature, best_split = np.divmod(
                    gains.reshape(n_nodes, -1).argmax(axis=1), MAX_SPLITS
                )
                features += best_feature.tolist()
                thresholds += splits[best_feature, best_split].tolist()
                node = 2 * node + (
                    bins[row_indices, best_feature[node]] > best_split[node]
                )
            residual_sums, hessian_sums = (
                np.bincount(node, d, 2**depth) for d in derivatives
            )
            leaf_values = (
                LEARNING_RATE * residual_sums / (hessian_sums + LEAF_L2_PENALTY)
            )
            margins += leaf_values[node]
            fitted_trees.append(
                {
                    "features": features,
                    "cuts": thresholds,
                    "leaves": leaf_values.tolist(),
                }
            )
        return cls(depth, fitted_trees)

    def probability(self, features: Column) -> Column:
        """Predict P(label = 1) for a feature array, passed as a column or a `let` variable."""

        def add_leaf_value(margin: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree.features[node]] > tree.cuts[node]).cast("int")
                )

            leaf_node = aggregate(sequence(lit(1), lit(self.depth)), lit(0), descend)
            return margin + tree.leaves[leaf_node - (2**self.depth - 1)]

        return 1 / (
            1
            + exp(
                -aggregate(
                    nested_lit(self.trees, _TREES_SCHEMA), lit(0.0), add_leaf_value
                )
            )
        )
