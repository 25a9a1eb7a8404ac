"""Test the permutation index's approximate nearest-neighbour search against brute force."""

import numpy as np
import pytest

from gridwear.llm.neighbours import PermutationIndex, choose_pivot_count
from gridwear.llm.permutations import InvertedFiles, PivotSpace
from tests.llm import brute_force

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def _make_vectors(distribution: str) -> np.ndarray:
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(4000, 32))
    if distribution == "clustered":
        vectors = 0.3 * vectors + rng.normal(size=(40, 32))[rng.integers(40, size=4000)]
    if distribution == "of many lengths":
        vectors *= rng.lognormal(0, 0.5, size=(4000, 1))
    if distribution == "a third alike":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "of many lengths", "a third alike"]
)
def test_recall_against_brute_force(frame, shape):
    vectors = _make_vectors(shape)
    vectors_df = frame(VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = PermutationIndex.build(
        vectors_df, pivots=512, sample_size=2000, shard_rows=1000
    )
    results = {}
    for row in (
        index.search(queries_df, queries_per_block=90)
        .sort("query_id", "rank")
        .collect()
    ):
        results.setdefault(row.query_id, []).append((-row.score, row.vec_id))
        assert row.rank == len(results[row.query_id])
        exact_score = vectors[row.query_id].astype(float) @ vectors[row.vec_id].astype(
            float
        )
        assert row.score == pytest.approx(exact_score, rel=1e-12)

    assert len(results) == 200
    assert all(
        len(neighbours) == 20 and neighbours == sorted(neighbours)
        for neighbours in results.values()
    )
    hits = [
        len(
            {vec_id for _, vec_id in neighbours}
            & set(brute_force.nearest(vectors, query_id))
        )
        for query_id, neighbours in results.items()
    ]
    assert np.mean(hits) / 20 >= 0.93
    if shape == "clustered":
        assert index.space.probes < 100 and index.space.reach < 100
        assert index.measure_recall(queries_df) == pytest.approx(np.mean(hits) / 20)


def test_skips_invalid_vectors_and_breaks_ties_by_smaller_id(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [9.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = frame(
        f"{VECTORS_SCHEMA}, id int, score int", [(*row, 0, 0) for row in rows]
    )
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_other_vectors(frame, rows):
    index = PermutationIndex.build(frame(VECTORS_SCHEMA, rows))
    assert index.search(frame(VECTORS_SCHEMA, [(0, [1.0])])).collect() == []


@pytest.mark.parametrize(
    ("pivots", "reach"),
    [(1, 32), (5, 32), (900, 40), (2048, 2048), (5000, 2049), (40_000, 39_000)],
)
def test_inverted_files_compute_footrule_distance_of_truncated_permutations(
    pivots, reach
):
    rng = np.random.default_rng(pivots)
    space = PivotSpace(rng.normal(size=(pivots, 8)).astype(np.float32), reach=reach)
    vectors = rng.normal(size=(150, 8))
    nearest_pivots = space.nearest(vectors)
    ranks = space.places(np.vstack([vectors[:30], -vectors[:30]]))
    expected = np.abs(
        ranks[:, nearest_pivots] - np.arange(nearest_pivots.shape[1])
    ).sum(axis=2)
    assert ranks.max() <= reach
    assert (
        InvertedFiles(nearest_pivots, pivots, reach).footrule(ranks) == expected
    ).all()


def test_pivot_count_grows_with_row_count():
    assert [choose_pivot_count(num_rows) for num_rows in (0, 10**6, 10**8)] == [
        2048,
        4000,
        40_000,
    ]
