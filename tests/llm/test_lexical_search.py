"""Test BM25 ranking against brute-force scoring of every document. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridwear.llm import ragged
from gridwear.llm.lexical_search import rank_documents, split_terms
from gridwear.llm.norm_buckets import TopScores, Vectors
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, random_prose

ITEMS_SCHEMA = "item_id long, text string"


def to_sparse_vectors(matrix: np.ndarray) -> Vectors:
    rows, terms = np.nonzero(matrix)
    return Vectors(
        terms,
        matrix[rows, terms],
        ragged.offsets_from_lengths((matrix > 0).sum(axis=1)),
    )


def randomly_sparsify(rng: np.random.Generator, matrix: np.ndarray) -> np.ndarray:
    return matrix.astype(int) * (rng.random(matrix.shape) < 0.3)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aZ09 _@[`{\x00\x7fİé\n\U0001f642", max_size=8), max_size=5))
def test_split_terms_matches_regex_tokenizer(texts):
    terms, offsets = split_terms(pa.array(texts, pa.string()))
    actual = pa.ListArray.from_arrays(offsets, terms.cast(pa.string())).to_pylist()
    assert actual == list(map(brute_force.tokenize, texts))


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 12),
    st.integers(1, 40),
    st.sampled_from([3, 10**6]),
)
def test_pruning_preserves_top_k_results_and_ties(seed, k, bucket_rows, weight_limit):
    rng = np.random.default_rng(seed)
    queries, documents = (
        randomly_sparsify(rng, rng.integers(0, weight_limit, (n, 12))) for n in (7, 90)
    )
    ids = rng.permutation(90) - 40
    top_scores = TopScores(to_sparse_vectors(queries), k, bucket_rows)
    for shard in np.array_split(np.arange(90), 3):
        top_scores.offer(ids[shard], to_sparse_vectors(documents[shard]))
    for scores, actual_ids, actual_scores in zip(
        queries @ documents.T, top_scores.ids, top_scores.scores
    ):
        order = [i for i in np.lexsort((ids, -scores))[:k] if scores[i]]
        assert actual_ids[actual_scores > 0].tolist() == ids[order].tolist()
        assert actual_scores[actual_scores > 0].tolist() == scores[order].tolist()


def test_norm_bounds_prune_buckets_and_coordinate_bounds_reduce_rescoring():
    rng = np.random.default_rng(0)
    lengths = rng.lognormal(5, 1.5, (20_000, 1))
    documents = randomly_sparsify(rng, lengths * rng.random((20_000, 30)))
    top_scores = TopScores(to_sparse_vectors(rng.integers(0, 9, (10, 30))), 20, 256)
    top_scores.offer(np.arange(20_000), to_sparse_vectors(documents))
    assert top_scores.pairs["bounded"] < top_scores.pairs["offered"] / 10
    assert top_scores.pairs["rescored"] < top_scores.pairs["bounded"] / 10


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 1500, "bucket_rows": 8}], ids=str
)
def test_ranking_of_edge_case_rows_matches_brute_force(frame, sizes):
    rng = random.Random(1)
    texts = [random_prose(rng, rng.randint(1, 80)) for _ in range(200)]
    texts += [texts[3]] * 100 + [
        None,
        "",
        "?!",
        "İSTANBUL The",
        random_prose(rng, 150_000) + " needle",
    ]
    documents = [*enumerate(texts), (3, texts[3]), (None, texts[5]), (-1, texts[7])]
    items = [*enumerate(texts[:12]), (20, None), (21, "absent"), (22, "needle NEEDLE")]
    items += [(None, "the"), (23, "İstanbul"), (24, "istanbul")]
    ranked_df = rank_documents(
        frame(DOCUMENTS_SCHEMA, documents).repartition(3),
        frame(ITEMS_SCHEMA, items),
        **sizes,
    )
    rows = ranked_df.collect()
    assert set(rows) == brute_force.rank_bm25(documents, items) and len(rows) == len(
        set(rows)
    )


def test_merges_query_rows_by_id_and_ignores_extra_columns(frame):
    documents = [(1, "red fox"), (2, "red red hen"), (3, "blue")]
    documents_df = frame(
        "key int, body string, score int, terms int", [(*d, 0, None) for d in documents]
    )
    items_df = frame(
        "name string, body string, id int", [("q", t, 0) for t in ("red", "red", "hen")]
    )
    columns = "key", "body", "name", "body"
    ranked_df = rank_documents(
        documents_df, items_df, *columns, top=1, k1_tenths=9, b_percent=75
    )
    assert set(ranked_df.collect()) == brute_force.rank_bm25(
        documents, [("q", "red hen")], 1, 9, 75
    )


@pytest.mark.parametrize(
    ("documents", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])],
    ids=["no documents", "no queries", "no terms"],
)
def test_returns_no_results_when_either_input_has_no_terms(frame, documents, items):
    assert (
        rank_documents(
            frame(DOCUMENTS_SCHEMA, documents), frame(ITEMS_SCHEMA, items)
        ).collect()
        == []
    )
