r"""Vectorised pre-tokenization for byte-level BPE. Merges never cross a pre-token boundary.

Pre-tokens are the matches of the standard GPT-2 pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

computed for a whole batch of texts from the classes of adjacent characters.
"""

import os
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridwear.errors import GridwearError
from gridwear.llm import ragged

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise GridwearError(
            f"give the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, filename)


def _character_starts(utf8: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero((utf8 & 0xC0) != 0x80), len(utf8))


def _build_character_classes() -> np.ndarray:
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    utf8 = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = ragged.to_binary_array(utf8, _character_starts(utf8)).cast(pa.string())
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    # Arrow treats the four ASCII separator control characters as whitespace; Unicode does not.
    classes[0x1C:0x20] = _OTHER
    return classes


def _split_contractions(
    code_points: np.ndarray, is_text_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


class PreTokenizer:
    """Pre-tokenizer that stores its character class table so executors share a Unicode version."""

    def __init__(self):
        self._classes = _build_character_classes()

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded UTF-8 pre-tokens and each text's offsets into them."""
        data, text_offsets = ragged.flatten_strings(texts)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_offsets = _character_starts(data)
        is_text_boundary = np.zeros(len(char_offsets), bool)
        is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True

        char_classes = self._classes[code_points]
        is_class_change = (char_classes[1:] != char_classes[:-1]) & ~is_text_boundary[
            1:-1
        ]
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= is_class_change & (code_points[:-1] != ord(" "))
        # The last character of a whitespace run either starts the next pre-token or forms its own.
        is_start[:-2] |= is_class_change & (char_classes[:-1] == _SPACE)
        _split_contractions(code_points, is_text_boundary, is_start)

        split_offsets = char_offsets[is_start]
        return ragged.to_binary_array(
            data, split_offsets
        ).dictionary_encode(), np.searchsorted(split_offsets, text_offsets)
