"""Tests that encoding, decoding and token counts match the public tokenizer libraries."""

import random
import string
import sys

import numpy as np
import pytest

from gridwear.llm.bpe import ByteBpe, merge_bytes
from gridwear.llm.perfect_hash import PerfectHash
from gridwear.llm.pretokens import resolve_tokenizer_path
from gridwear.llm.queries import RANK_FILE, TOKENIZER_FILE
from gridwear.llm.token_counts import TokenCounter
from tests.llm.corpus import collect_by_doc_id, make_documents_df, random_prose


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.load(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load(resolve_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def texts():
    """Synthetic edge cases for the pre-tokenizer split pattern, plus some very long texts."""
    rng = random.Random(1)
    fragments = [
        *"''   \n\t\rstrevmldS1²é漢😀.!\x00\x1c\x85\xa0 ",
        "'ll",
        "<|endoftext|>",
    ]
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    return [
        *(
            None,
            "",
            " ",
            "'",
            "it'",
            "s",
            "a  ",
            "don't we'LL ''s 're",
            "<|endoftext|>",
        ),
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)),
        "".join(
            f"{c}'s " for c in characters[:0x3400] + rng.sample(characters, 20_000)
        ),
        "a" * 100_001 + " " * 5000 + "=" * 7777,
        "".join(rng.choices(string.ascii_lowercase, k=200_000)),
        random_prose(rng, 400_000),
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 20_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = np.arange(size, dtype=np.uint64) * np.uint64(2)
    hash_table = PerfectHash(keys)
    assert sorted(hash_table.slots(keys)) == list(range(size))
    assert hash_table.find(keys).tolist() == list(range(size))
    assert set(hash_table.find(keys + np.uint64(1))) == {-1}


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert merge_bytes(b"aaa", ranks) == [3, 0]
    assert merge_bytes(b"aab", ranks) == [0, 2]


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(frame, texts, tiktoken_encoder, name):
    vocabulary = ByteBpe.load(resolve_tokenizer_path(name))
    reference_encode = tiktoken_encoder(name)
    result = (
        vocabulary.round_trip(make_documents_df(frame, texts))
        .toArrow()
        .sort_by("doc_id")
    )
    for text, row in zip(texts, result.to_pylist(), strict=True):
        assert row["token_ids"] == reference_encode(text or "")
        assert row["decoded"] == (text or "").encode()


def test_out_of_vocabulary_ids_decode_to_null(frame, vocabulary):
    token_ids = [[64, 65], [], None, [64, None], [-1], [50_256], [1 << 40]]
    decoded_df = vocabulary.decode(
        frame("doc_id long, token_ids array<long>", list(enumerate(token_ids)))
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


def test_token_counts_match_tokenizer_library(frame, counter, texts, library_count):
    counts = collect_by_doc_id(
        counter.count(make_documents_df(frame, texts)), "n_tokens"
    )
    assert counts == list(map(library_count, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.load(resolve_tokenizer_path("word_bpe_49k.json"))


def test_preserves_duplicate_rows_and_extra_columns(frame, vocabulary, counter):
    schema = "doc_id long, text string, token_ids string, n_tokens string, decoded int, x int"
    docs_df = frame(schema, [(None, "ab ab", "old", "old", 0, 7)] * 2)
    result_df = vocabulary.decode(vocabulary.encode(counter.count(docs_df)))
    assert result_df.collect() == [(None, "ab ab", [397, 450], 2, b"ab ab", 7)] * 2


def test_empty_input_returns_no_rows(frame, vocabulary, counter):
    assert (
        vocabulary.decode(
            vocabulary.encode(counter.count(make_documents_df(frame, [])))
        ).collect()
        == []
    )
