"""Represent vectors as pivot permutations and search one shard of a permutation index.

Vectors with similar directions rank a fixed set of pivots in a similar order. A vector is therefore
indexed by its nearest pivots only, and compared with a query by Spearman's footrule: the sum, over
those pivots, of the absolute difference between their ranks in the two permutations. A query's
permutation is truncated too: all further pivots share one rank, so their posting lists are skipped.
"""

from dataclasses import dataclass, replace

import numpy as np

from gridwear.llm import ragged

ALL_PIVOTS = np.iinfo(np.int32).max
NEAREST_PIVOTS = 32
# A query's truncated permutation must cover this fraction of its true neighbours' pivots.
TARGET_COVERAGE = 0.9
CALIBRATION_QUERIES = 400
# Regardless of the cutoff, each shard reranks at least this many candidates per requested neighbour.
MIN_CANDIDATES = 4

# Limits on the number of vector-pivot pairs, and of vectors, processed per chunk.
_CHUNK_PAIRS = 1 << 21
_CHUNK_ROWS = 1024


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


class InvertedFiles:
    """One posting list per pivot: the vectors that have it among their nearest, and at which rank.

    `reach` is the rank that a query assigns to all pivots beyond its own nearest.
    """

    def __init__(self, nearest_pivots: np.ndarray, pivots: int, reach: int):
        self._size, prefix_length = nearest_pivots.shape
        self._reach = min(reach, pivots)
        self._sum_type = np.min_scalar_type(
            max(prefix_length * self._reach - 1, 1 << 8)
        )
        self._place_type = np.dtype(f"i{self._sum_type.itemsize}")
        self._rows, ranks = np.divmod(
            np.argsort(nearest_pivots, axis=None, kind="stable"), prefix_length
        )
        self._places = ranks.astype(self._place_type)[:, None]
        self._bounds = ragged.offsets_from_lengths(
            np.bincount(nearest_pivots.ravel(), minlength=pivots)
        )
        distances = np.abs(
            np.minimum(np.arange(pivots), reach)[:, None] - np.arange(prefix_length)
        )
        self.footrule_by_chance = distances.mean(axis=0).sum()
        self.farthest = int((self._reach - np.arange(prefix_length)).sum())

    def footrule(self, query_ranks: np.ndarray) -> np.ndarray:
        """Return the footrule distance from each query (rows) to each vector (columns).

        Every pair starts at the maximum distance, which is then reduced for each shared pivot.
        """
        distances = np.full(
            (self._size, len(query_ranks)), self.farthest, self._sum_type
        )
        ranks_by_pivot = np.ascontiguousarray(query_ranks.T, self._place_type)
        query_counts = (ranks_by_pivot < self._reach).sum(axis=1)
        for pivot in np.flatnonzero(query_counts * np.diff(self._bounds)):
            postings = slice(*self._bounds[pivot : pivot + 2])
            pairs = self._rows[postings]
            vector_rank = self._places[postings]
            query_rank = ranks_by_pivot[pivot]
            # Queries without this pivot are unaffected; filtering them out only pays off if most lack it.
            if 8 * query_counts[pivot] < len(query_rank):
                active_queries = np.flatnonzero(query_rank < self._reach)
                pairs = (pairs[:, None], active_queries)
                query_rank = query_rank[active_queries]
            distances[pairs] -= (
                self._reach - vector_rank - np.abs(query_rank - vector_rank)
            ).view(self._sum_type)
        return np.ascontiguousarray(distances.T)


@dataclass(frozen=True)
class PivotSpace:
    """The pivots and search parameters; the defaults give an exhaustive search.

    A query is routed to the vectors whose first pivot is among its `probes` nearest, scans the
    posting lists of its `reach` nearest, and reranks the vectors with a priority of at least `cutoff`.
    """

    pivots: np.ndarray
    probes: int = ALL_PIVOTS
    reach: int = ALL_PIVOTS
    cutoff: float = -np.inf

    @classmethod
    def fit(
        cls, sample: np.ndarray, pivots: int, neighbours: int, recall: float
    ) -> "PivotSpace":
        """Draw pivots from a sample, and tune the search on the remainder to meet the target `recall`.

        Neighbours are closer in the full table than in a sample, so recall there is no lower.
        """
        if pivots < 1:
            raise ValueError("there must be at least one pivot")
        sample = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
        num_pivots = min(pivots, -(-len(sample) // 2))
        space = cls(np.unique(_l2_normalize(sample[:num_pivots]), axis=0))
        holdout = sample[num_pivots:]
        if len(holdout) <= MIN_CANDIDATES * neighbours:
            return space

        queries = holdout[:CALIBRATION_QUERIES]
        scores = queries @ holdout.T
        np.fill_diagonal(scores, -np.inf)
        ground_truth = np.argpartition(-scores, neighbours, axis=1)[:, :neighbours]
        nearest_pivots = space.nearest(holdout)
        ranks = space.places(queries)
        true_ranks = ranks[
            np.arange(len(queries))[:, None, None], nearest_pivots[ground_truth]
        ]
        reach = max(int(np.quantile(true_ranks, TARGET_COVERAGE)) + 1, NEAREST_PIVOTS)
        index = InvertedFiles(nearest_pivots, len(space.pivots), reach)
        footrule = np.take_along_axis(
            index.footrule(np.minimum(ranks, reach)), ground_truth, axis=1
        )
        priority = _candidate_priority(
            index, footrule, np.linalg.norm(holdout, axis=1)[ground_truth]
        )
        # Split the allowed recall loss evenly between routing and ranking.
        loss_budget = (1 - recall) / 2
        probes = int(np.quantile(true_ranks[:, :, 0], 1 - loss_budget)) + 1
        return replace(
            space,
            probes=probes,
            reach=reach,
            cutoff=float(np.quantile(priority, loss_budget)),
        )

    def _chunks(self, num_rows: int) -> list[slice]:
        chunk_size = int(np.clip(_CHUNK_PAIRS // len(self.pivots), 1, _CHUNK_ROWS))
        return [
            slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
        ]

    def nearest(self, vectors: np.ndarray, count: int = NEAREST_PIVOTS) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        count = min(count, len(self.pivots))
        indices = np.empty((len(vectors), count), np.int32)
        for chunk in self._chunks(len(vectors)):
            distance = -_l2_normalize(vectors[chunk]) @ self.pivots.T
            top_k = np.argpartition(distance, count - 1, axis=1)[:, :count]
            order = np.argsort(np.take_along_axis(distance, top_k, axis=1), axis=1)
            indices[chunk] = np.take_along_axis(top_k, order, axis=1)
        return indices

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Return the rank of every pivot in each vector's permutation, capped at `reach`."""
        nearest_pivots = self.nearest(vectors, self.reach)
        ranks = np.full(
            (len(vectors), len(self.pivots)), nearest_pivots.shape[1], np.int32
        )
        np.put_along_axis(
            ranks, nearest_pivots, np.arange(nearest_pivots.shape[1]), axis=1
        )
        return ranks

    def search_shard(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        nearest_pivots: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        neighbours: int,
    ):
        """Yield (query id, top neighbour ids, inner products) per query; `ids` must be ascending."""
        index = InvertedFiles(nearest_pivots, len(self.pivots), self.reach)
        norms = np.linalg.norm(vectors, axis=1)
        min_candidates = min(MIN_CANDIDATES * neighbours + 1, len(ids))
        for chunk in self._chunks(len(queries)):
            distances = index.footrule(self.places(queries[chunk]))
            for query_id, query, footrule in zip(
                query_ids[chunk], queries[chunk], distances
            ):
                priority = _candidate_priority(index, footrule, norms)
                candidates = np.flatnonzero(priority >= self.cutoff)
                if len(candidates) < min_candidates:
                    candidates = np.flatnonzero(
                        priority
                        >= np.partition(priority, -min_candidates)[-min_candidates]
                    )
                candidates = candidates[ids[candidates] != query_id]
                # Unlike a matrix product, this gives equal vectors exactly equal scores.
                scores = (vectors[candidates] * query).sum(axis=1)
                top_k = np.argsort(-scores, kind="stable")[:neighbours]
                yield query_id, ids[candidates[top_k]], scores[top_k]


def _candidate_priority(
    index: InvertedFiles, footrule: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Convert footrule distance to a similarity, scaled by the vector norm like an inner product."""
    return (index.footrule_by_chance - footrule) * norms
