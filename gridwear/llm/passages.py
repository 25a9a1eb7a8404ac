"""Split texts into passages and extract a fixed-length feature vector for each passage."""

import string

import numpy as np
import pyarrow as pa

from gridwear.llm import ragged
from gridwear.llm.batches import split_words

PASSAGE_WORDS = 96

# Groups of bytes that are counted together; the remaining control characters fall into group 0.
_BYTE_GROUPS = (
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(char.encode() for char in string.punctuation),
)
_BYTE_TO_GROUP = np.array(
    [
        next((i for i, group in enumerate(_BYTE_GROUPS, 1) if b in group), 0)
        for b in range(256)
    ]
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 64

N_FEATURES = len(_BYTE_GROUPS) + 1 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 4


def _sqrt_frequencies(
    passage_ids: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return each value's relative frequency per passage, square-rooted to upweight rare values."""
    counts = np.bincount(
        passage_ids * shape[1] + values, minlength=shape[0] * shape[1]
    ).reshape(shape)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _count_repeated_ngrams(
    hashes: np.ndarray,
    text_ids: np.ndarray,
    passage_ids: np.ndarray,
    offsets: np.ndarray,
    n: int,
) -> np.ndarray:
    """Count the word n-grams starting in each passage that occurred earlier in the same text."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngrams = sum(hashes[i : i + num_ngrams] * ragged.base_power(i) for i in range(n))
    same_text = text_ids[:num_ngrams] == text_ids[n - 1 : n - 1 + num_ngrams]
    text_ids = text_ids[:num_ngrams][same_text]
    passage_ids = passage_ids[:num_ngrams][same_text]
    ngrams = ngrams[same_text]
    # Pack one sort key: text (12 bits), n-gram hash (30 bits), passage within the text (21 bits).
    short_hash = (ngrams >> np.uint64(34)).view(np.int64)
    keys = np.sort(
        text_ids << 51
        | short_hash << 21
        | np.minimum(passage_ids - offsets[text_ids], 0x1FFFFF)
    )
    duplicates = keys[1:][keys[1:] >> 21 == keys[:-1] >> 21]
    return np.bincount(
        offsets[duplicates >> 51] + (duplicates & 0x1FFFFF), minlength=offsets[-1]
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return `N_FEATURES` features per passage for a batch of texts, and each text's row offsets.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words; an empty text yields
    one empty passage. The features are the passage's distributions of characters, word lengths and
    hashed words, how much it repeats the preceding text, and its length.
    """
    words, word_offsets = split_words(texts)
    word_counts = np.diff(word_offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = ragged.offsets_from_lengths(passage_counts)
    text_ids = ragged.owners(word_counts)
    passage_ids = (
        offsets[text_ids]
        + ragged.concat_ranges(0, word_counts)
        * passage_counts[text_ids]
        // word_counts[text_ids]
    )
    num_passages = offsets[-1]

    data, byte_offsets = ragged.flatten_strings(words)
    word_lengths = np.diff(byte_offsets)
    hashes = ragged.hash_strings(words)
    buckets = hashes.view(np.int64) & (_WORD_BUCKETS - 1)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    repeat_counts = [
        np.bincount(passage_ids[1:][repeats_previous], minlength=num_passages)
    ]
    repeat_counts += [
        _count_repeated_ngrams(hashes, text_ids, passage_ids, offsets, n)
        for n in (1, 4)
    ]
    passage_lengths = np.bincount(passage_ids, minlength=num_passages)
    num_groups = len(_BYTE_GROUPS) + 1
    columns = [
        _sqrt_frequencies(
            np.repeat(passage_ids, word_lengths),
            _BYTE_TO_GROUP[data],
            (num_passages, num_groups),
        ),
        _sqrt_frequencies(
            passage_ids,
            np.minimum(word_lengths, _WORD_LENGTH_BINS) - 1,
            (num_passages, _WORD_LENGTH_BINS),
        ),
        _sqrt_frequencies(passage_ids, buckets, (num_passages, _WORD_BUCKETS)),
        *(count / np.maximum(passage_lengths, 1) for count in repeat_counts),
        np.log1p(passage_lengths) / np.log1p(PASSAGE_WORDS),
    ]
    return np.column_stack(columns).astype(np.float32), offsets
