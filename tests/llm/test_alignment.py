"""Test token alignment against a byte-by-byte reference. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridwear.llm.alignment import TokenAlignment
from gridwear.llm.merge_path import find_overlaps, split_diagonals
from gridwear.llm.pretokens import resolve_tokenizer_path
from gridwear.llm.queries import PIECE_FILE, TOKENIZER_FILE
from gridwear.llm.vocabularies import MultiVocabularyEncoder, Vocabulary
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, random_prose

TOKEN_BOUNDARIES = st.sets(st.integers(1, 59)).map(
    lambda offsets: np.array([*sorted(offsets), 60])
)
TEXT_FRAGMENTS = [
    *" \t\n\r\x00\x1c\x85\xa0\u2003\u3000\u2581'sa1.éж語\U0001f642",
    "  ",
    " the",
    "<s>",
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "   a  b ",
        "\n",
        "a\u2581b",
        "<|endoftext|> <s> </s> <unk> <0x41>",
    ),
    *("語\U0001f642" * 40, "x" * 20_000, "same text", "same text"),
]


@pytest.fixture(scope="module")
def vocabularies():
    return [
        Vocabulary.load(resolve_tokenizer_path(name))
        for name in (TOKENIZER_FILE, PIECE_FILE)
    ]


@pytest.fixture(scope="module")
def encoder(vocabularies):
    return MultiVocabularyEncoder(vocabularies)


@pytest.fixture(scope="module")
def corpus(frame, vocabularies, both_tokenisations):
    """Return the alignment, IDs and expected tokens of edge-case rows with clashing column names."""
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, 60) for _ in range(30)),
        random_prose(rng, 50_000),
    ]
    rows = [*enumerate(texts), (12, texts[12]), (None, "no id")]
    df = frame(
        f"{DOCUMENTS_SCHEMA}, a int, row int", [(*row, None, 7) for row in rows]
    ).repartition(3)
    tokens = [both_tokenisations(text) for _, text in rows]
    return TokenAlignment(df, *vocabularies), [row[0] for row in rows], tokens


@settings(max_examples=300, deadline=None, database=None)
@given(TOKEN_BOUNDARIES, TOKEN_BOUNDARIES, st.integers(1, 70))
def test_merge_path_finds_all_overlaps_for_any_chunk_size(a_ends, b_ends, chunk_size):
    merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
    a_counts = np.cumsum([0] + [side == "a" for _, side in merged])
    assert (
        split_diagonals(a_ends, b_ends, np.arange(len(a_counts))).tolist()
        == a_counts.tolist()
    )
    token_by_byte = (
        np.searchsorted(ends, np.arange(60), "right") for ends in (a_ends, b_ends)
    )
    expected = [
        (a, b, a_ends[a] == b_ends[b]) for a, b in sorted(set(zip(*token_by_byte)))
    ]
    assert list(zip(*find_overlaps(a_ends, b_ends, chunk_size))) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    encoder, both_tokenisations, texts
):
    encodings = encoder.encode(pa.array([text and " " + text for text in texts]))
    for text, *packed_ids in zip(texts, *encodings):
        actual = [np.frombuffer(ids.as_py(), "<u2").tolist() for ids in packed_ids]
        assert actual == [
            [token_id for token_id, _ in tokens] for tokens in both_tokenisations(text)
        ]


@pytest.mark.parametrize(
    "broadcast_pairs", [10**6, 50, 0], ids=["broadcast", "both", "joined"]
)
def test_summaries_are_independent_of_join_strategy(corpus, broadcast_pairs):
    alignment, ids, tokens = corpus
    expected = [
        (doc_id, *row) for doc_id, row in zip(ids, brute_force.alignments(tokens))
    ]
    assert Counter(
        map(tuple, alignment.summaries(broadcast_pairs).collect())
    ) == Counter(expected)
    assert [row[0] for row in expected if row[1:] == (0, 0, 0, 0, 0, 0, "")] == [
        0,
        1,
        5,
    ]


def test_links_and_pair_counts_match_brute_force(corpus):
    alignment, ids, tokens = corpus
    links = [brute_force.token_links(*tokenisations)[0] for tokenisations in tokens]
    actual = zip(*alignment.links().toArrow().to_pydict().values())
    assert Counter(actual) == Counter(
        (doc_id, *link) for doc_id, doc_links in zip(ids, links) for link in doc_links
    )
    counts = Counter(
        pair for doc_links in links for pair in {link[3:5] for link in doc_links}
    )
    assert {
        row[:2]: row.documents for row in alignment.pair_counts().collect()
    } == counts


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no tokens"])
def test_handles_input_without_tokens(frame, vocabularies, rows):
    alignment = TokenAlignment(frame(DOCUMENTS_SCHEMA, rows), *vocabularies)
    assert alignment.summaries().collect() == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
    assert alignment.links().collect() == []


def test_rejects_normalising_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(resolve_tokenizer_path("word_bpe_49k.json"))
