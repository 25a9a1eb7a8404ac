"""Test line deduplication by deletion-neighbourhood join against an all-pairs comparison."""

import random

import pytest

from gridwear.llm.line_dedup import drop_repeated_lines
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, make_documents_df, random_prose


@pytest.mark.parametrize(
    "edits, letters, longest, least",
    [
        (0, "ab", 7, 4),
        (1, "aabé", 11, 4),
        (2, "aab😀", 15, 4),
        (1, "abcdefgh", 6, None),
    ],
)
def test_line_dedup_matches_brute_force(
    frame, many_blocks, edits, letters, longest, least
):
    rng = random.Random(edits)

    def random_line():
        characters = rng.choices(letters, k=rng.randint(0, longest))
        return "".join(characters) + rng.choice(" \r\t")

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 9))) for _ in range(120)
    ]
    options = {"max_edits": edits, "min_chars": least} if least else {}
    result_df = drop_repeated_lines(make_documents_df(frame, texts), **options)
    assert collect_by_doc_id(result_df, "text") == brute_force.remove_repeated_lines(
        texts, edits, least or 1
    )


def test_detects_each_edit_type_and_counts_transposition_as_two_edits(frame):
    texts = [
        "Subscribe to our newsletter\nYes",
        "Subscribe to our newsletter!\nsubscribe to our newsletter\nSubscribe to or newsletter",
        "  Subscribe to our newsletter\n\nSubscribe to our newslettre\nYet\nYes",
    ]
    assert drop_repeated_lines(make_documents_df(frame, texts), min_chars=10).sort(
        "doc_id"
    ).collect() == [
        (0, texts[0], 2, 0, 0),
        (1, "", 3, 0, 3),
        (2, "\nSubscribe to our newslettre\nYet", 4, 2, 0),
    ]


def test_handles_very_long_and_very_frequent_lines(frame):
    long_line = random_prose(random.Random(5), 30_000)
    separator = "=" * 100_000
    similar_lines = "\n".join(
        f"Page {chr(0x4E00 + i)} of the book" for i in range(3000)
    )
    texts = [
        long_line,
        long_line[:-9] + "#" + long_line[-9:],
        separator,
        separator[:500] + "-" + separator[501:],
        similar_lines,
    ]
    result_df = drop_repeated_lines(
        make_documents_df(frame, [*texts, "the same\n" * 50_000])
    )
    expected = [
        long_line,
        "",
        separator,
        "",
        similar_lines.split("\n")[0],
        "the same\n",
    ]
    assert collect_by_doc_id(result_df, "text") == expected


def test_handles_edge_case_rows(frame):
    rows = [
        (None, "bb\naa"),
        (1, None),
        (2, ""),
        *[(3, "aa")] * 2,
        (4, "cc\ndd"),
        (4, "cc\nee"),
    ]
    schema = "id int, body string, doc int, line int, n_lines string"
    documents_df = frame(schema, [(*row, 8, 9, "old") for row in rows])
    actual = drop_repeated_lines(documents_df, "id", "body").sort("id").collect()
    assert [row[:5] for row in actual[:5]] == [
        (None, "bb", 8, 9, 2),
        (1, None, 8, 9, 0),
        (2, "", 8, 9, 0),
        *[(3, "aa", 8, 9, 1)] * 2,
    ]
    assert sorted("\n".join(row.body for row in actual[5:]).split()) == [
        "cc",
        "dd",
        "ee",
    ]


def test_empty_input_returns_no_rows(frame):
    assert drop_repeated_lines(make_documents_df(frame, [])).collect() == []
