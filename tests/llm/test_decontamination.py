"""Test automaton-based contamination detection against a brute-force n-gram search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridwear.llm.decontamination import PASSAGE_WINDOWS, find_contamination
from gridwear.llm.word_automaton import UNKNOWN, WordAutomaton
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    random_prose,
    random_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def _make_test_data():
    rng = random.Random(4)
    passages = [random_words(rng, size) for size in (40, 25, 13, 14, 12, 3)]
    items = [(i * 7, " ".join(words)) for i, words in enumerate(passages)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "no id"),
        (8, None),
        (9, "?!"),
        (10, "la la"),
    ]
    texts = [
        None,
        "",
        "...",
        "la la la",
        "lala la",
        "No ID",
        random_prose(rng, 50_000) + " la LA",
    ]
    for _ in range(80):
        parts = [random_prose(rng, rng.choice((0, 3, 300)))]
        for words in rng.choices(passages, k=rng.randint(0, 3)):
            start = rng.choice((0, 0, 1, 5))
            excerpt = rng.choice((" ", ",\n", " _ ")).join(
                words[start : rng.randint(12, 45)]
            )
            parts += [
                rng.choice((excerpt, excerpt.title())),
                random_prose(rng, rng.choice((0, 9))),
            ]
        texts.append(" ".join(parts))
    return texts, items


def test_hits_match_brute_force_with_single_or_multiple_automata(frame):
    texts, items = _make_test_data()
    single_rows, sharded_rows = (
        find_contamination(
            make_documents_df(frame, texts),
            frame(ITEMS_SCHEMA, items),
            automaton_bytes=size,
        )
        .sort("doc_id")
        .collect()
        for size in (1 << 20, 2000)
    )
    actual = [
        (row.n_words, row.n_hit, row["items"], row.contaminated) for row in single_rows
    ]
    assert actual == [brute_force.contamination(text, items) for text in texts]
    assert sharded_rows == single_rows


def test_span_offsets_refer_to_original_text(frame):
    text = "😀 é… -- What IS\n the capital?  Paris, of course; señor Ünal"
    benchmark_df = frame(
        "item_id string, q string, a string", [("x", "what is the capital", "Ünal")]
    )
    documents_df = make_documents_df(frame, [text])
    row = find_contamination(
        documents_df, benchmark_df, item_text_cols=("q", "a")
    ).first()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "What IS\n the capital",
        "Ünal",
    ]
    assert row["items"] == ["x"]


def test_five_percent_threshold_is_inclusive(frame):
    texts = [
        "hit " * hits + "word " * misses for hits, misses in ((1, 19), (1, 20), (3, 57))
    ]
    result_df = find_contamination(
        make_documents_df(frame, texts), frame(ITEMS_SCHEMA, [(1, "hit")])
    )
    assert collect_by_doc_id(result_df, "contaminated") == [True, False, True]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 4])
def test_preserves_duplicate_rows_and_extra_columns(frame, automaton_bytes):
    schema = "doc_id long, text string, n_hit string, words int"
    documents_df = frame(schema, [(None, "a b", "", 5)] * 2)
    benchmark_df = frame(
        "item_id long, text string, item int", [(1, "a", 0), (2, "b", 0)]
    )
    result_df = find_contamination(
        documents_df, benchmark_df, automaton_bytes=automaton_bytes
    )
    assert result_df.select("doc_id", "n_hit", "words").collect() == [(None, 2, 5)] * 2


def test_handles_empty_documents_or_benchmark(frame):
    result_df = find_contamination(
        make_documents_df(frame, ["a b"]), frame(ITEMS_SCHEMA, [])
    )
    assert result_df.select("n_words", "n_hit", "contaminated").collect() == [
        (2, 0, False)
    ]
    assert (
        find_contamination(
            make_documents_df(frame, []), frame(ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=12),
    st.lists(st.integers(UNKNOWN, 3), max_size=30),
)
def test_automaton_finds_all_windows_ending_at_each_word(windows, phrase):
    lengths = np.array([len(window) for window in windows], int)
    flat_words = np.array([word for window in windows for word in window], int)
    automaton, window_ids = WordAutomaton.build(
        flat_words, lengths.cumsum() - lengths, lengths
    )
    text = [*phrase, *flat_words] * 4
    for end, longest_match in enumerate(automaton.scan(np.array(text, int)), 1):
        matches = {
            n: len(window)
            for n, window in zip(window_ids, windows)
            if text[:end][-len(window) :] == window
        }
        assert longest_match == max(matches, key=matches.get, default=-1)
        assert not matches or set(
            automaton.with_suffixes(np.array([longest_match]))
        ) == set(matches)


def test_splitting_long_item_preserves_all_windows(frame):
    item_words = [f"w{i}" for i in range(2 * PASSAGE_WINDOWS + 13)]
    texts = [
        " ".join(item_words[start : start + 13])
        for start in range(len(item_words) - 11)
    ]
    result_df = find_contamination(
        make_documents_df(frame, texts),
        frame(ITEMS_SCHEMA, [(1, " ".join(item_words))]),
    )
    assert collect_by_doc_id(result_df, "n_hit") == [13] * (len(texts) - 1) + [0]


def test_windows_do_not_cross_document_boundaries(frame):
    documents_df = make_documents_df(
        frame, ["x a", "b a", "", "b", "a\u00a0b", "a b"]
    ).coalesce(1)
    result_df = find_contamination(documents_df, frame(ITEMS_SCHEMA, [(1, "a b")]))
    assert collect_by_doc_id(result_df, "n_hit") == [0, 0, 0, 0, 0, 2]


def test_large_benchmark_uses_single_scan_without_join(frame, capsys):
    item_words = (
        np.random.default_rng(4).integers(50_000, size=(14_000, 80)).astype(str)
    )
    items = [
        (item_id, " ".join(words)) for item_id, words in enumerate(item_words.tolist())
    ]
    texts = [
        items[13_999][1],
        " ".join(item_words[5, 30:43]),
        " ".join(item_words[5, 30:42]),
    ]
    result_df = find_contamination(
        make_documents_df(frame, texts).coalesce(1), frame(ITEMS_SCHEMA, items)
    )
    assert result_df.select("n_hit", "items").collect() == [
        (80, ["13999"]),
        (13, ["5"]),
        (0, []),
    ]
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan
