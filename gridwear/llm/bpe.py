"""Byte-level BPE encoding and decoding using a tiktoken-format rank file.

Encoding has two paths. Pre-tokens that are already vocabulary tokens are looked up with a minimal
perfect hash. The rest go through BPE merging, implemented with a heap over a linked list.
"""

import base64
from array import array
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gridwear.llm import ragged
from gridwear.llm.batches import map_slices
from gridwear.llm.columns import sanitize_text, with_struct_fields
from gridwear.llm.perfect_hash import PerfectHash
from gridwear.llm.pretokens import PreTokenizer

# Approximate size limit of each task's cache of merged pre-tokens. The cache is cleared when full.
MAX_CACHE_BYTES = 64 << 20

_CACHE_ENTRY_BYTES = 120
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct([("token_ids", _TOKEN_IDS_TYPE), ("decoded", pa.binary())])


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token to ids in O(n log n), merging the lowest rank first (leftmost on ties)."""
    size, get_rank = len(piece), ranks.get
    # Segments are indexed by start offset. A segment absorbed by a merge points to the end.
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        end = next_start[start]
        ids.append(ranks[piece[start:end]])
        start = end
    return ids


class _MergeCache(dict):
    """Cache of packed token ids by pre-token, computed on first access."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks, self._bytes = ranks, 0

    def __missing__(self, piece: bytes) -> bytes:
        if self._bytes > MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        packed = self[piece] = array("i", merge_bytes(piece, self._ranks)).tobytes()
        self._bytes += len(piece) + len(packed) + _CACHE_ENTRY_BYTES
        return packed


class ByteBpe:
    """Byte-level BPE tokenizer that uses ranks as token ids. Encoding and decoding never shuffle."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        token_by_id = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._tokens = pa.array(
            [token_by_id.get(rank) for rank in range(max(token_by_id) + 1)], pa.binary()
        )
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._hash = PerfectHash(
            ragged.hash_strings(pa.array(list(ranks), pa.binary()))
        )
        self._pre_tokenizer = PreTokenizer()

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(
        self, documents: DataFrame, text_col: str = "text", ids_col: str = "token_ids"
    ) -> DataFrame:
        """Tokenize each text without truncation, adding or replacing the column `ids_col`.

        Null and empty texts produce an empty array. Special tokens are encoded as ordinary text.
        All rows are preserved, and an empty input produces an empty output.
        """
        return documents.withColumn(
            ids_col, self._with_memo(self._encode, text_col, _TOKEN_IDS_TYPE)
        )

    def decode(
        self, encoded: DataFrame, ids_col: str = "token_ids", bytes_col: str = "decoded"
    ) -> DataFrame:
        """Decode each array of token ids to bytes, adding or replacing the column `bytes_col`.

        An empty array decodes to empty bytes. A null array, or one with a null or unknown id,
        decodes to null.
        """
        kernel = partial(_decode, self._tokens)
        ids = col(ids_col).try_cast("array<int>")
        return encoded.withColumn(
            bytes_col, map_slices(ids, lambda: kernel, pa.binary())
        )

    def round_trip(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Run `encode` followed by `decode`, using one Python worker per task instead of two."""

        def encode_and_decode(cache: _MergeCache, texts: pa.Array) -> pa.Array:
            ids = self._encode(cache, texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(self._tokens, ids)], type=_ROUND_TRIP_TYPE
            )

        return with_struct_fields(
            documents, self._with_memo(encode_and_decode, text_col, _ROUND_TRIP_TYPE)
        )

    def _with_memo(
        self, kernel: Callable, text_col: str, return_type: pa.DataType
    ) -> Column:
        ranks = self._ranks
        return map_slices(
            sanitize_text(text_col),
            lambda: partial(kernel, _MergeCache(ranks)),
            return_type,
        )

    def _whole_token_ids(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's token id, or -1. Hash matches are verified by comparing bytes."""
        ids = self._ids[self._hash.find(ragged.hash_strings(pieces), missing=0)]
        is_match = pc.equal(self._tokens.take(ids), pieces).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, ids, np.int32(-1))

    def _encode(self, cache: _MergeCache, texts: pa.Array) -> pa.Array:
        pieces, offsets = self._pre_tokenizer.split(texts)
        vocab_ids = self._whole_token_ids(pieces.dictionary)
        merged = [
            cache[piece]
            for piece in pieces.dictionary.filter(vocab_ids < 0).to_numpy(False)
        ]
        lengths = np.ones(len(vocab_ids), np.int64)
        lengths[vocab_ids < 0] = (
            np.fromiter(map(len, merged), np.int64) // vocab_ids.itemsize
        )
        ids = np.repeat(vocab_ids, lengths)
        ids[ids < 0] = np.frombuffer(b"".join(merged), np.int32)
        piece_ids = ragged.to_list_array(
            ids, ragged.offsets_from_lengths(lengths)
        ).take(pieces.indices)
        return pa.ListArray.from_arrays(
            piece_ids.offsets.take(offsets), piece_ids.values
        )


def _decode(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    pieces = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    offsets = ragged.offsets_from_lengths(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    piece_lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pieces, mask=id_lists.is_null()
    )
    return pc.binary_join(piece_lists, b"")
