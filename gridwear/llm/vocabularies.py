"""Encode texts with several public tokenizers at once, caching the token ids of each word.

Texts are split into words at spaces that no token can span. The tokenizer libraries are called only
for words missing from the task's cache, and the output still matches theirs exactly.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridwear.llm import ragged
from gridwear.llm.token_counts import build_char_to_byte_map, validate_byte_level_bpe

# Per-task cache limits: number of words, and size of each word in bytes.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 48

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

EncodeFn = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, and an encoder factory for texts that start with a space.

    A lossless tokenizer can encode several words per call.
    """

    token_bytes: pa.Array
    new_encoder: Callable[[], EncodeFn]
    words_per_call: int = 1

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load byte-level BPE from a `.json` file, or SentencePiece from a `.model` file."""
        content = Path(path).read_bytes()
        return (
            _load_byte_level_vocabulary(content.decode())
            if path.endswith(".json")
            else _load_sentencepiece_vocabulary(content)
        )

    @property
    def id_type(self) -> np.dtype:
        """The dtype used to pack token ids."""
        return np.dtype("<u2" if len(self.token_bytes) <= 1 << 16 else "<u4")

    def lengths(self) -> np.ndarray:
        """Return the byte length of each token."""
        return pc.binary_length(self.token_bytes).to_numpy()

    def packed_ids(self, encode: EncodeFn, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids, or an empty value if it does not round-trip."""
        data, offsets = ragged.flatten_strings(words)
        chunks = ragged.to_binary_array(
            data, np.append(offsets[: -1 : self.words_per_call], len(data))
        )
        texts = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(encode(texts), pa.list_(pa.int32()))
        tokens = pa.ListArray.from_arrays(
            encoded.offsets, self.token_bytes.take(encoded.values)
        )
        is_lossless = pc.equal(pc.binary_join(tokens, b""), chunks)
        ids = encoded.filter(is_lossless).flatten().to_numpy().astype(self.id_type)
        word_lengths = (
            np.diff(offsets) * np.repeat(is_lossless, self.words_per_call)[: len(words)]
        )
        id_offsets = np.searchsorted(
            ragged.offsets_from_lengths(self.lengths()[ids]),
            ragged.offsets_from_lengths(word_lengths),
        )
        return ragged.to_binary_array(ids.view(np.uint8), id_offsets * ids.itemsize)


def _load_byte_level_vocabulary(content: str) -> Vocabulary:
    validate_byte_level_bpe(config := json.loads(content))
    vocab = config["model"]["vocab"]
    char_to_byte = build_char_to_byte_map()
    tokens = [b""] * (max(vocab.values()) + 1)
    for token_text, token_id in vocab.items():
        tokens[token_id] = token_text.translate(char_to_byte).encode("latin-1")

    def create_encoder() -> EncodeFn:
        tokenizer = Tokenizer.from_str(content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    covers_all_bytes = sum(len(token) == 1 for token in tokens) == 256
    return Vocabulary(pa.array(tokens), create_encoder, 64 if covers_all_bytes else 1)


def _load_sentencepiece_vocabulary(content: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(len(model))))
    if any(re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece) for piece in pieces):
        raise ValueError("pieces that reach across words are not supported")
    tokens = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]

    def create_encoder() -> EncodeFn:
        processor = SentencePieceProcessor(model_proto=content)
        # Strip the leading space because SentencePiece adds its own.
        return lambda texts: processor.encode(
            [text[1:] for text in texts], num_threads=1
        )

    return Vocabulary(pa.array(tokens), create_encoder)


def split_at_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and each text's offsets into them.

    A word starts at a space, unless it follows another space or might precede whitespace.
    """
    data, text_offsets = ragged.flatten_strings(texts)
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    may_be_space = (np.arange(256) <= ord(" ")) | np.isin(
        np.arange(256), _UNICODE_SPACE_LEAD_BYTES
    )
    is_unsafe_split = (
        (data[spaces - 1] == ord(" "))
        | may_be_space[data[spaces + 1]]
        | is_boundary[spaces + 1]
    )
    is_boundary[spaces[~is_unsafe_split]] = True
    split_offsets = np.flatnonzero(is_boundary)
    return ragged.to_binary_array(
        data, split_offsets
    ).dictionary_encode(), np.searchsorted(split_offsets, text_offsets)


class MultiVocabularyEncoder:
    """Task-local encoder that applies several vocabularies and caches the results by word."""

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._encoders = [(vocab, vocab.new_encoder()) for vocab in vocabularies]
        self._known: dict[bytes, tuple[bytes, ...]] = {}

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return packed token ids per vocabulary. Each text must be empty or start with a space.

        If a text fails to round-trip in any vocabulary, its ids are empty in all of them.
        """
        words, offsets = split_at_spaces(texts)
        word_ids_by_vocab = self._look_up(words.dictionary)
        failure_counts = sum(
            pc.binary_length(ids).to_numpy() == 0 for ids in word_ids_by_vocab
        )
        word_indices, word_counts = words.indices.to_numpy(), np.diff(offsets)
        is_lossless = ragged.segment_sums(failure_counts[word_indices], offsets) == 0
        word_indices, offsets = word_indices[
            np.repeat(is_lossless, word_counts)
        ], ragged.offsets_from_lengths(word_counts * is_lossless)
        flattened_ids = (
            ragged.flatten_strings(ids.take(word_indices)) for ids in word_ids_by_vocab
        )
        return [
            ragged.to_binary_array(packed, byte_offsets[offsets])
            for packed, byte_offsets in flattened_ids
        ]

    def _look_up(self, words: pa.Array) -> list[pa.Array]:
        keys = words.to_numpy(zero_copy_only=False)
        results = list(map(self._known.get, keys))
        if miss_indices := [i for i, ids in enumerate(results) if ids is None]:
            uncached_words = words.take(miss_indices)
            packed = (
                vocab.packed_ids(encode, uncached_words)
                for vocab, encode in self._encoders
            )
            columns = (ids.to_numpy(zero_copy_only=False) for ids in packed)
            for i, ids in zip(miss_indices, zip(*columns, strict=True), strict=True):
                results[i] = ids
                if (
                    len(self._known) < MAX_CACHED_WORDS
                    and len(keys[i]) <= MAX_CACHED_WORD_BYTES
                ):
                    self._known[keys[i]] = ids
        vocab_indices = range(len(self._encoders))
        return [
            pa.array([ids[vocab_index] for ids in results], pa.binary())
            for vocab_index in vocab_indices
        ]
