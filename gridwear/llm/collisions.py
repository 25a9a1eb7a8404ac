"""Cosine similarity search by collision counting over sorted projections (Huang et al. 2015).

Under a Gaussian random projection, the difference between two unit vectors at distance d is
normally distributed with standard deviation d. A vector collides with a query if its projection
falls in a window centred on the query's. Similar pairs collide in nearly all projections and others
in fewer than half, so the collision count separates them. The binomial distribution gives the count
required for a target recall.
"""

import math
from dataclasses import dataclass

import numpy as np

# Half-width of the collision window, as a multiple of the maximum distance of a linked pair.
_WINDOW = 2.0
_VERIFY_BATCH_ROWS = 64


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two so its squares stay in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class CollisionTest:
    """Candidate filter: only pairs that miss in at most `allowed_misses` projections are verified."""

    threshold: float
    projections: int
    allowed_misses: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, projections: int, seed: int = 0
    ) -> "CollisionTest":
        """Return the strictest test that achieves `recall` for pairs exactly at the threshold."""
        miss_prob = math.erfc(_WINDOW / math.sqrt(2))
        pass_prob = 0.0
        for misses in range(projections + 1):
            combinations = math.comb(projections, misses)
            pass_prob += (
                combinations
                * miss_prob**misses
                * (1 - miss_prob) ** (projections - misses)
            )
            if pass_prob >= recall:
                break
        return cls(threshold, projections, misses, seed)

    def candidates(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the (query, target) pairs with enough collisions.

        A window is a contiguous range of a sorted projection, so its members are the difference of
        two prefixes. Prefixes are stored as bitsets, and misses are tracked in bit-sliced counters.
        """
        shape = self.projections, queries.shape[1]
        directions = np.random.default_rng([self.seed, 0]).standard_normal(shape)
        query_projs, target_projs = (
            directions @ vecs.T / _norms(vecs) for vecs in (queries, targets)
        )
        radius = _WINDOW * math.sqrt(max(2 - 2 * self.threshold, 1e-14))
        bitset_shape = len(queries), math.ceil(len(targets) / 64)
        # Initialize the counters so that they overflow as soon as `allowed_misses` is exceeded.
        num_planes = self.allowed_misses.bit_length()
        initial_count = (1 << num_planes) - 1 - self.allowed_misses
        zeros = np.zeros(bitset_shape, "<u8")
        counters = [
            ~zeros if initial_count >> plane & 1 else zeros.copy()
            for plane in range(num_planes)
        ]
        rejected = zeros.copy()
        for query_proj, target_proj in zip(query_projs, target_projs, strict=True):
            order = target_proj.argsort()
            prefixes = np.zeros((len(order) + 1, bitset_shape[1]), "<u8")
            prefixes[np.arange(len(order)) + 1, order >> 6] = 1 << (order & 63).astype(
                "<u8"
            )
            np.bitwise_or.accumulate(prefixes, out=prefixes)
            low, high = np.searchsorted(
                target_proj[order], [query_proj - radius, query_proj + radius]
            )
            carry = ~(prefixes[high] ^ prefixes[low])
            for counter in counters:
                counter ^= carry
                carry &= ~counter
            rejected |= carry
        return np.unpackbits(~rejected.view(np.uint8), 1, len(targets), "little").view(
            bool
        )

    def links(
        self, queries: np.ndarray, targets: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate pairs whose cosine similarity is at least the threshold."""
        linked = np.zeros_like(candidate_mask)
        query_norms = _norms(queries)
        target_norms = _norms(targets)
        for start in range(0, len(queries), _VERIFY_BATCH_ROWS):
            rows = slice(start, start + _VERIFY_BATCH_ROWS)
            columns = np.flatnonzero(candidate_mask[rows].any(axis=0))
            norm_products = query_norms[rows, None] * target_norms[columns]
            linked[rows, columns] = (
                queries[rows] @ targets[columns].T / norm_products >= self.threshold
            )
        return linked & candidate_mask


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


@dataclass(frozen=True)
class Dealing:
    """LSH scheme that partitions a group into cells `rounds` times, by the signs of `bits` projections."""

    bits: int
    rounds: int

    @classmethod
    def cheapest(cls, num_blocks: float, threshold: float, recall: float) -> "Dealing":
        """Return the scheme with the lowest replication factor for a group of `num_blocks` blocks.

        A pair at the threshold must share a cell in at least one round with probability `recall`.
        Within a cell, every pair of blocks is compared.
        """
        same_sign_prob = min(1 - math.acos(threshold) / math.pi, 1 - 1e-9)
        min_rounds = (
            math.log1p(-recall) / math.log1p(-(same_sign_prob**bits))
            for bits in range(1, 31)
        )
        schemes = [
            cls(0, 1),
            *(
                cls(bits, math.ceil(rounds))
                for bits, rounds in enumerate(min_rounds, 1)
            ),
        ]
        return min(
            schemes,
            key=lambda scheme: scheme.rounds * max(num_blocks / 2**scheme.bits, 1),
        )

    def cells(self, vectors: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return each vector's cell (LSH bucket) in each round."""
        shape = self.rounds * self.bits, vectors.shape[1]
        signs = vectors @ np.random.default_rng([seed, 1]).standard_normal(shape).T > 0
        return signs.reshape(len(vectors), self.rounds, self.bits) @ (
            1 << np.arange(self.bits)
        )
