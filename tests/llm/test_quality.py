"""Tests that the classifier learns to find low-quality passages from document labels alone."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gridwear.llm.attention import GatedAttention
from gridwear.llm.passages import PASSAGE_WORDS, extract_passage_features
from gridwear.llm.quality import fit_quality_model
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    make_documents_df,
    random_prose,
    random_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def _make_document(rng, num_passages, junk_index=None):
    """Generate synthetic prose, replacing the passage at `junk_index` (if given) with junk."""
    passages = [random_prose(rng, PASSAGE_WORDS) for _ in range(num_passages)]
    if junk_index is not None:
        passages[junk_index] = " ".join(
            f"{word.upper()}$$" for word in random_words(rng, PASSAGE_WORDS)
        )
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(frame):
    rng, texts = random.Random(8), []
    for doc_id in range(400):
        num_passages = rng.randint(1, 8)
        junk_index = None if doc_id % 2 else rng.randrange(num_passages)
        texts.append(_make_document(rng, num_passages, junk_index))
    labels = [(doc_id, doc_id % 2) for doc_id in range(400)]
    labels += [(None, 1), (1, None), (3, 7), (5, 1), (9999, 0)]
    return fit_quality_model(
        make_documents_df(frame, texts), frame(LABELS_SCHEMA, labels)
    )


def test_gradient_matches_log_loss_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention.untrained(5, rng)
    network.output[:] = rng.normal(size=len(network.output))
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_log_loss():
        probabilities = network.forward(features, offsets).probability
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for weights, gradient in zip(network, network.gradient(features, offsets, labels)):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_log_loss()
        weights += step
        assert compute_log_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_detects_single_junk_passage_in_unseen_documents(frame, model):
    rng = random.Random(9)
    junk_indices = [rng.choice([None, rng.randrange(12)]) for _ in range(100)]
    scored_df = model.score(
        make_documents_df(
            frame, [_make_document(rng, 12, index) for index in junk_indices]
        )
    )
    for junk_index, row in zip(junk_indices, scored_df.sort("doc_id").collect()):
        assert (row.score > 0.5) == (junk_index is None)
        assert sum(row.attention) == pytest.approx(1, abs=1e-5)
        assert junk_index is None or np.argmax(row.attention) == junk_index


def test_scores_match_unbatched_reference_network(frame, model):
    rng = random.Random(10)
    texts = [
        None,
        "",
        "one",
        _make_document(rng, 3),
        _make_document(rng, 7, 6),
        random_prose(rng, 150),
    ]
    for text, row in zip(
        texts, model.score(make_documents_df(frame, texts)).sort("doc_id").collect()
    ):
        features, _ = extract_passage_features(pa.array([text or ""]))
        score, attention = brute_force.attention_score(model.network, features)
        assert [row.score, *row.attention] == pytest.approx(
            [score, *attention], abs=1e-6
        )


def test_last_passage_of_long_document_affects_score(frame, model):
    clean_text = _make_document(random.Random(1), 1000)
    text_with_junk = f"{clean_text} {_make_document(random.Random(2), 1, 0)}"
    rows = (
        model.score(make_documents_df(frame, [clean_text, text_with_junk]))
        .sort("doc_id")
        .collect()
    )
    assert rows[1].score < rows[0].score
    assert np.argmax(rows[1].attention) == 1000


def test_passage_features_are_independent_of_batching():
    texts = [
        "a a b a a b a a",
        "",
        " \n",
        "a",
        random_prose(random.Random(3), 500),
        "a a b a",
    ]
    batched, _ = extract_passage_features(pa.array(texts))
    unbatched = np.vstack(
        [extract_passage_features(pa.array([text]))[0] for text in texts]
    )
    assert np.array_equal(batched, unbatched)


def test_scores_edge_case_rows(frame, model):
    rows = [(1, None, "x"), (2, "", "x"), (None, "word", "x"), (None, "word", "x")]
    scores = collect_by_doc_id(
        model.score(frame(f"{DOCUMENTS_SCHEMA}, score string", rows)), "score"
    )
    assert scores[0] == pytest.approx(scores[1]) and scores[2] == pytest.approx(
        scores[3]
    )
    assert all(0 <= score <= 1 for score in scores)
    assert model.score(make_documents_df(frame, [])).collect() == []


@pytest.mark.parametrize("labels, options", [([], {}), ([(0, 1)], {"max_passages": 1})])
def test_score_is_one_half_without_training_data(frame, labels, options):
    docs_df = make_documents_df(frame, ["word " * 500])
    untrained_model = fit_quality_model(
        docs_df, frame(LABELS_SCHEMA, labels), **options
    )
    assert collect_by_doc_id(untrained_model.score(docs_df), "score") == [0.5]
