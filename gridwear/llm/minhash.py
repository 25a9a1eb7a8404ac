"""Word n-gram sets, MinHash signatures with LSH banding, and exact intersection sizes."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridwear.llm import ragged
from gridwear.llm.batches import split_words

SKETCH_TYPE = pa.struct(
    {"digest": pa.binary(), "size": pa.int64(), "buckets": pa.list_(pa.int64())}
)

_MAX_MATRIX_CELLS = 4 << 20


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves `recall` at similarity `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def ngram_sets(texts: pa.Array, words_per_gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit word n-gram hashes of each text, and the per-text offsets.

    Texts are lowercased and split on whitespace. A non-empty text with fewer than `words_per_gram`
    words produces a single n-gram.
    """
    words, offsets = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(offsets)
    # Zero-pad between texts so that a short text still forms a full n-gram.
    starts = offsets[:-1] + words_per_gram * np.arange(len(word_counts))
    padded = np.zeros(len(words) + words_per_gram * (len(word_counts) + 1), np.uint64)
    padded[ragged.concat_ranges(starts, word_counts)] = ragged.hash_strings(words)
    num_windows = len(padded) - words_per_gram
    shifted = (
        padded[i : i + num_windows] * ragged.base_power(i)
        for i in range(words_per_gram)
    )
    ngram_counts = np.maximum(word_counts - words_per_gram + 1, word_counts > 0)
    ngrams = ragged.splitmix64(sum(shifted)[ragged.concat_ranges(starts, ngram_counts)])
    offsets = ragged.offsets_from_lengths(ngram_counts)
    for start, end in zip(offsets, offsets[1:]):
        ngrams[start:end].sort()
    is_first = np.ones(len(ngrams) + 1, bool)
    is_first[1:-1] = ngrams[1:] != ngrams[:-1]
    is_first[offsets] = True
    return ngrams[is_first[:-1]], ragged.offsets_from_lengths(is_first)[offsets]


def compute_sketches(
    words_per_gram: int, banding: Banding, texts: pa.Array
) -> pa.Array:
    """Compute the 128-bit digest, size and per-band LSH buckets of each text's n-gram set."""
    ngrams, offsets = ngram_sets(texts, words_per_gram)
    sizes = np.diff(offsets)
    digest_halves = np.column_stack(
        [
            ragged.segment_sums(hashes, offsets)
            for hashes in (ngrams, ragged.splitmix64(ngrams))
        ]
    )
    digests = ragged.to_binary_array(
        digest_halves.ravel().view(np.uint8), 16 * np.arange(len(offsets))
    )

    # The n-gram hashes are already uniform, so odd multipliers are good enough as permutations.
    seeds = np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64).reshape(
        banding
    )
    multipliers = ragged.splitmix64(seeds).astype(np.uint32) | np.uint32(1)
    hashes32 = ngrams.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    minhashes = [
        [np.minimum.reduceat(hashes32 * multiplier, starts) for multiplier in band]
        for band in multipliers
    ]
    buckets = np.zeros((len(texts), banding.bands), np.uint64)
    buckets[sizes > 0] = (
        ragged.splitmix64((seeds[..., None] << np.uint64(32)) + minhashes).sum(axis=1).T
    )
    fields = [
        digests,
        pa.array(sizes),
        ragged.matrix_to_list_array(buckets.view(np.int64)),
    ]
    return pa.StructArray.from_arrays(fields, type=SKETCH_TYPE)


def intersection_sizes(
    ngrams: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Return a matrix of the number of n-grams shared by each `left` set and each `right` set.

    Multiplies incidence matrices in chunks of n-grams to bound memory. N-grams that occur in only
    one set are skipped, so the entry for a set paired with itself is not meaningful.
    """
    order = np.argsort(ngrams)
    set_indices = ragged.owners(np.diff(offsets))[order]
    ngrams = ngrams[order]
    is_duplicate = np.r_[False, ngrams[1:] == ngrams[:-1], False]
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    set_indices = set_indices[is_shared]
    col_indices = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    num_sets = len(offsets) - 1
    num_cols = col_indices.max(initial=-1) + 1
    chunk_width = max(_MAX_MATRIX_CELLS // num_sets, 1)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_cols, chunk_width):
        chunk = slice(*np.searchsorted(col_indices, [start, start + chunk_width]))
        incidence = np.zeros((num_sets, min(chunk_width, num_cols - start)), np.float32)
        incidence[set_indices[chunk], col_indices[chunk] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts
