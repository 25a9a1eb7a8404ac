"""Test embedding near-deduplication against an all-pairs comparison. All vectors are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from gridwear.llm.collisions import CollisionTest, Dealing
from gridwear.llm.embedding_dedup import EmbeddingDuplicates
from tests.llm import brute_force

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("allowed_misses", [0, 1, 4, 7, 8, 20])
def test_bit_plane_collision_counts_match_brute_force(allowed_misses):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(50, 4))
    vectors = rng.normal(size=(131, 4))
    directions = np.random.default_rng([0, 0]).standard_normal((20, 4))
    misses = np.abs(
        (l2_normalize(queries)[:, None] - l2_normalize(vectors)) @ directions.T
    ) > 2 * math.sqrt(0.14)
    candidates = CollisionTest(0.93, 20, allowed_misses).candidates(queries, vectors)
    assert (
        np.array_equal(candidates, misses.sum(axis=2) <= allowed_misses)
        and candidates.any()
    )


@pytest.mark.parametrize("recall", [0.8, 0.99])
def test_pairs_at_threshold_meet_target_recall(recall):
    rng = np.random.default_rng(1)
    collision_hits = []
    bucket_hits = []
    bucketing = Dealing.cheapest(1000, 0.93, recall)
    for seed in range(20):
        neighbours = rotate_to_cosine(
            rng, vectors := l2_normalize(rng.normal(size=(400, 64))), 0.93
        )
        candidates = CollisionTest.for_recall(0.93, recall, 32, seed).candidates(
            vectors, neighbours
        )
        assert candidates.sum() - candidates.trace() < 0.001 * candidates.size
        collision_hits.append(candidates.diagonal())
        bucket_hits.append(
            (bucketing.cells(vectors, seed) == bucketing.cells(neighbours, seed)).any(
                axis=1
            )
        )
    assert recall - 0.005 <= np.mean(collision_hits) < 1
    assert (
        np.mean(bucket_hits) == pytest.approx(recall, abs=0.05)
        and np.mean(bucket_hits) > recall - 0.01
    )


def test_replication_factor_grows_slowly_with_input_size():
    small, large = (
        Dealing.cheapest(num_blocks, 0.93, 0.9999) for num_blocks in (10**3, 10**6)
    )
    assert 2**large.bits > 10**6 / 2 and large.rounds < 5 * small.rounds
    assert Dealing.cheapest(3, 0.93, 0.9999) == Dealing(0, 1)


@pytest.mark.parametrize("block_rows", [4096, 20], ids=["one round", "many rounds"])
def test_clusters_chains_and_duplicates_match_brute_force(frame, block_rows):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(400, 24)))
    chain = [base_vectors[0]]
    for _ in range(30):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.94))
    cluster = rotate_to_cosine(rng, np.tile(base_vectors[1], (70, 1)), 0.965)
    borderline = rotate_to_cosine(
        rng, base_vectors[2:102], rng.uniform(0.9299, 0.9301, (100, 1))
    )
    vectors = np.vstack(
        [base_vectors, chain, cluster, 1e3 * borderline, np.tile(cluster[0], (300, 1))]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int).tolist()
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels))
    assert (Dealing.cheapest(500 / block_rows, 0.93, 0.99995).rounds > 1) == (
        block_rows == 20
    )
    duplicates = EmbeddingDuplicates(
        frame(EMBEDDINGS_SCHEMA, rows).repartition(3), block_rows=block_rows
    )
    assert sorted(
        duplicates.components().collect()
    ) == brute_force.embedding_components(rows)


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (112, [3.0, 4.0], None),
        (113, [3.0, 4.0], None),
        (114, [3.0, 4.0, 0.0], 1),
    ]
    rows += [(115, [3.0, 4.0], 2), (116, [-3.0, -4.0], 1), (None, [3.0, 4.0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(7, [3.0, 4.0], 1)] * 2 + [
        (5, [3e300, 4e300], 1),
        (6, [3e-320, 4e-320], 1),
    ]
    expected += [(7, 3, 5, False), (7, 3, 5, False), (5, 3, 5, True), (6, 3, 5, False)]
    # These two vectors have a cosine similarity of exactly 93 / 100.
    rows += [(8, [1.0, 0, 0, 0, 0], 1), (9, [93.0, 35, 11, 2, 1], 1)]
    expected += [(8, 1, 8, True), (9, 1, 8, False)]
    df = frame(
        f"{EMBEDDINGS_SCHEMA}, id int, digest int", [(*row, 0, None) for row in rows]
    )
    assert Counter(EmbeddingDuplicates(df).components().collect()) == Counter(expected)


def test_compares_all_vectors_without_label_column(frame):
    df = frame("key int, v array<float>", [(1, [1, 0]), (2, [1, 1]), (3, [0, 1])])
    components_df = EmbeddingDuplicates(
        df, "key", "v", None, threshold=0.7
    ).components()
    assert sorted(components_df.collect()) == [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
    ]


def test_empty_input_has_no_components(frame):
    assert (
        EmbeddingDuplicates(frame(EMBEDDINGS_SCHEMA, [])).components().collect() == []
    )
