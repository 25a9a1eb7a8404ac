"""Test helpers for generating synthetic text and collecting results."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ke li mo nu pra ste tion wen zor ül é".split()
_STOP_WORDS = "the of and to in is".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def random_prose(rng: random.Random, count: int) -> str:
    return " ".join(
        word + rng.choice(",." + " " * 10).strip() for word in random_words(rng, count)
    )


def make_documents_df(frame, texts):
    """Build a documents DataFrame, using each text's index as its `doc_id`."""
    return frame(DOCUMENTS_SCHEMA, list(enumerate(texts)))


def collect_by_doc_id(df, column: str) -> list:
    """Collect one column as a list ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
