"""Vectorised token counting for byte-level BPE, without materialising the tokens.

The distinct pre-tokens of a batch are stored in one ragged array. Each iteration merges the
lowest-ranked pair in every pre-token at once. The symbols left after the last one are counted.
"""

import json
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridwear.llm import ragged
from gridwear.llm.batches import map_slices
from gridwear.llm.columns import sanitize_text
from gridwear.llm.perfect_hash import PerfectHash
from gridwear.llm.pretokens import PreTokenizer

# Symbols 0 to 255 are bytes. This sentinel terminates every sequence and is never merged.
_END_MARKER = 256


def build_char_to_byte_map() -> dict[int, int]:
    """Map the code points (256 and up) that tokenizer files use for unprintable bytes to bytes."""
    unprintable = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, 256))


def validate_byte_level_bpe(config: dict) -> None:
    """Raise `ValueError` if a tokenizer config uses features beyond plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32 | right).view(np.uint64)


def _pack_byte_trigrams(data: np.ndarray) -> np.ndarray:
    widened = data.astype(np.int32)
    return widened[:-2] << 16 | widened[1:-1] << 8 | widened[2:]


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position of a consecutive run, from the left, as for "aa" in "aaaa"."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


class TokenCounter:
    """Counts tokens given BPE merges in rank order and special tokens that count as one each."""

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], special_tokens: Iterable[str] = ()
    ):
        symbol_ids = {bytes([byte]): byte for byte in range(256)}
        merged_ids = [
            symbol_ids.setdefault(left + right, len(symbol_ids) + 1)
            for left, right in merges
        ]
        pairs = np.array(
            [(symbol_ids[left], symbol_ids[right]) for left, right in merges]
        )
        self._products = np.array(merged_ids, np.int32)
        self._pairs = PerfectHash(_pack_pair_keys(pairs[:, 0], pairs[:, 1]))
        self._no_merge = len(merges)
        self._byte_ranks = self._ranks(*np.indices((_END_MARKER + 1, _END_MARKER + 1)))
        trigrams = {
            token[i : i + 3] for token in symbol_ids for i in range(len(token) - 2)
        }
        self._triples = np.array(
            [int.from_bytes(trigram, "big") for trigram in trigrams]
        )
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._pre_tokenizer = PreTokenizer()

    @classmethod
    def load(cls, path: str) -> "TokenCounter":
        """Load a Hugging Face `tokenizers` JSON file. Only plain byte-level BPE is accepted."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        validate_byte_level_bpe(config)
        char_to_byte = build_char_to_byte_map()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            tuple(token.translate(char_to_byte).encode("latin-1") for token in pair)
            for pair in pairs
        ]
        return cls(merges, [token["content"] for token in config["added_tokens"]])

    def count(
        self, documents: DataFrame, text_col: str = "text", count_col: str = "n_tokens"
    ) -> DataFrame:
        """Add or replace `count_col` with the number of tokens in each text.

        Null and empty texts have zero tokens, and long texts are not truncated. Special tokens in
        the text count as one each, and none are added. Preserves all rows and requires no shuffle.
        """
        counts = map_slices(
            sanitize_text(text_col), lambda: self._count_texts, pa.int64()
        )
        return documents.withColumn(count_col, counts)

    def _count_texts(self, texts: pa.Array) -> pa.Array:
        parts_by_text = [
            re.split(self._special, t) if self._special else [t]
            for t in texts.to_pylist()
        ]
        flat_parts = pa.array(
            [part for parts in parts_by_text for part in parts], pa.string()
        )
        pretokens, offsets = self._pre_tokenizer.split(flat_parts)
        counts = self._count_pieces(pretokens.dictionary)[pretokens.indices.to_numpy()]
        part_offsets = ragged.offsets_from_lengths(
            [len(parts) for parts in parts_by_text]
        )
        return pa.array(
            ragged.segment_sums(counts, offsets[part_offsets])
            + np.diff(part_offsets)
            - 1
        )

    def _count_pieces(self, pretokens: pa.Array) -> np.ndarray:
        data, offsets = ragged.flatten_strings(pretokens)
        split_offsets = self._safe_cuts(data, offsets)
        symbols = np.insert(data.astype(np.int32), split_offsets[1:], _END_MARKER)
        counts = self._surviving_symbols(symbols, np.diff(split_offsets) + 1) - 1
        return ragged.segment_sums(counts, np.searchsorted(split_offsets, offsets))

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return `offsets` plus split points no token can span, to keep huge pre-tokens cheap."""
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._byte_ranks[data[:-1], data[1:]] == self._no_merge
        is_unknown_trigram = np.isin(
            _pack_byte_trigrams(data), self._triples, invert=True, kind="table"
        )
        is_split[1:-2] &= is_unknown_trigram
        is_split[2:-1] &= is_unknown_trigram
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.find(_pack_pair_keys(left, right), missing=self._no_merge)

    def _surviving_symbols(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each sequence's length after all merges, dropping sequences as they finish."""
        final_lengths = lengths.copy()
        active_indices = np.arange(len(lengths))
        ranks = self._byte_ranks[symbols, np.roll(symbols, -1)]
        while len(active_indices):
            starts = ragged.offsets_from_lengths(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            has_merge = min_ranks < self._no_merge
            keep_mask = np.repeat(has_merge, lengths)
            positions = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, lengths))
            )
            positions = _drop_overlapping_positions(positions)
            symbols[positions] = self._products[ranks[positions]]
            ranks[positions], keep_mask[positions + 1] = -1, False

            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[has_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_indices = active_indices[has_merge]
            final_lengths[active_indices] = lengths
            merged_positions = np.flatnonzero(ranks < 0)
            for left in (merged_positions - 1, merged_positions):
                ranks[left] = self._ranks(symbols[left], symbols[left + 1])
        return final_lengths
