"""Exact top-k inner product search on sparse integer vectors, based on LEMP (Teflioudi et al. 2015).

Documents are sorted by descending norm and split into buckets. Each query's threshold is its
current k-th best score. By Cauchy-Schwarz, a query can skip a bucket and all later ones if even
the largest norm in the bucket cannot reach that threshold. Within a bucket, only the query's focus
coordinates are scanned; the rest are bounded by their maximum value in the bucket. Documents whose
upper bound reaches the threshold are then rescored in integer arithmetic. The bounds include a
tolerance for rounding error, so pruning never drops a true result.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

from gridwear.llm import ragged

BUCKET_ROWS = 1024

# The combined upper bound of the skipped coordinates is at most this fraction of the threshold.
_PRUNING_RATIO = 0.5
# Queries are run against a bucket in batches of about this many coordinates.
_COORDINATES_PER_BATCH = 2048
_TOLERANCE_FACTOR = 1 + 1e-9


class Vectors(NamedTuple):
    """Non-negative sparse vectors stored as ragged arrays."""

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the vector that each coordinate belongs to."""
        return ragged.owners(np.diff(self.bounds))

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the vectors at the given row indices."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        indices = ragged.concat_ranges(self.bounds[rows], sizes)
        return Vectors(
            self.terms[indices],
            self.values[indices],
            ragged.offsets_from_lengths(sizes),
        )

    def only(self, mask: np.ndarray) -> "Vectors":
        """Return the vectors with only the coordinates selected by `mask`."""
        return Vectors(
            self.terms[mask],
            self.values[mask],
            ragged.offsets_from_lengths(mask)[self.bounds],
        )

    def norms(self) -> np.ndarray:
        """Return the Euclidean norm of each vector."""
        squares = self.values.astype(float) ** 2
        return np.sqrt(np.bincount(self.owners(), squares, len(self.bounds) - 1))


class _Bucket:
    """An inverted index with a posting list (`rows`, `values`) and maximum value (`peak`) per term."""

    def __init__(self, ids: np.ndarray, documents: Vectors):
        self.ids, self.norms = ids, documents.norms()
        keys = documents.terms.astype(np.int64) * len(ids) + documents.owners()
        order = keys.argsort()
        self._keys = keys[order]
        self.values = documents.values[order]
        terms, self.rows = np.divmod(self._keys, len(ids))
        self.starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self.terms, self.sizes = terms[self.starts], np.diff(
            self.starts, append=len(terms)
        )
        self.peak = np.maximum.reduceat(self.values, self.starts)

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list index. Missing terms map to an arbitrary list."""
        return np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)

    def products(self, queries: Vectors) -> np.ndarray:
        """Compute the floating-point inner product of every query with every document."""
        list_indices = self.lists_of(queries.terms)
        shape = (len(queries.bounds) - 1, len(self.ids))
        sizes = self.sizes[list_indices]
        postings = ragged.concat_ranges(self.starts[list_indices], sizes)
        flat_indices = (
            np.repeat(queries.owners() * len(self.ids), sizes) + self.rows[postings]
        )
        products = np.repeat(queries.values, sizes) * self.values[postings]
        return np.bincount(flat_indices, products, shape[0] * shape[1]).reshape(shape)

    def exact_products(self, queries: Vectors, rows: np.ndarray) -> np.ndarray:
        """Compute the exact inner product of each query with its corresponding document in `rows`."""
        lookup_keys = (
            queries.terms.astype(np.int64) * len(self.ids) + rows[queries.owners()]
        )
        positions = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        products = (
            queries.values
            * self.values[positions]
            * (self._keys[positions] == lookup_keys)
        )
        return ragged.segment_sums(products, queries.bounds)


class TopScores:
    """The running top-k document `scores` and `ids` per query. A score of 0 marks an empty slot.

    Queries should list their most frequent terms first, since those are the best ones to skip.
    `pairs` counts the query-document pairs that were offered, bounded and rescored.
    """

    def __init__(self, queries: Vectors, top: int, bucket_rows: int = BUCKET_ROWS):
        self._queries = queries
        self._norms = queries.norms()
        self._bucket_rows = bucket_rows
        self.scores, self.ids = np.zeros((2, len(self._norms), top), np.int64)
        self.pairs = Counter()

    def offer(self, ids: np.ndarray, documents: Vectors) -> None:
        """Update the top-k results with a batch of documents."""
        norms = documents.norms()
        norm_order = np.argsort(-norms, kind="stable")
        self.pairs["offered"] += len(ids) * len(self._norms)
        for start in range(0, len(ids), self._bucket_rows):
            rows = norm_order[start : start + self._bucket_rows]
            can_reach_threshold = self._norms * norms[
                rows[0]
            ] * _TOLERANCE_FACTOR >= np.maximum(self.scores[:, -1], 1)
            if not len(active_queries := np.flatnonzero(can_reach_threshold)):
                return
            bucket = _Bucket(ids[rows], documents.take(rows))
            batch_ids = (
                np.diff(self._queries.bounds)[active_queries].cumsum()
                // _COORDINATES_PER_BATCH
            )
            for query_indices in np.split(
                active_queries, np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                self._search(bucket, query_indices)

    def _search(self, bucket: _Bucket, query_indices: np.ndarray) -> None:
        queries = self._queries.take(query_indices)
        thresholds = np.maximum(self.scores[query_indices, -1], 1)
        queries = queries.only(
            bucket.terms[bucket.lists_of(queries.terms)] == queries.terms
        )
        term_bounds = queries.values * bucket.peak[bucket.lists_of(queries.terms)]
        cumulative_bounds = ragged.prefix_sums(term_bounds)
        term_query = queries.owners()
        is_skipped = (
            cumulative_bounds[1:] - cumulative_bounds[queries.bounds[term_query]]
            <= _PRUNING_RATIO * thresholds[term_query]
        )

        partial_scores = bucket.products(queries.only(~is_skipped))
        coordinate_bounds = ragged.segment_sums(
            term_bounds * is_skipped, queries.bounds
        )[:, None]
        norm_bounds = queries.only(is_skipped).norms()[:, None] * bucket.norms
        if len(bucket.ids) >= (top := self.scores.shape[1]):
            thresholds = np.maximum(
                thresholds, np.partition(partial_scores, -top, axis=1)[:, -top]
            )
        upper_bounds = (
            partial_scores + np.minimum(coordinate_bounds, norm_bounds)
        ) * _TOLERANCE_FACTOR
        query_rows, doc_rows = np.nonzero(upper_bounds >= thresholds[:, None])
        self.pairs.update(bounded=partial_scores.size, rescored=len(doc_rows))
        self._admit(
            query_indices[query_rows],
            bucket.ids[doc_rows],
            bucket.exact_products(queries.take(query_rows), doc_rows),
        )

    def _admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_queries = np.unique(query_indices)
        top = self.scores.shape[1]
        query_indices = np.append(query_indices, np.repeat(updated_queries, top))
        ids = np.append(ids, self.ids[updated_queries])
        scores = np.append(scores, self.scores[updated_queries])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(top)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_indices],
            scores[top_indices],
        )
