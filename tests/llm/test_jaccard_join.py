"""Test the pairs and clusters found by MinHash banding against an all-pairs comparison."""

import random
from collections import Counter

import pytest

from gridwear.llm.components import connected_components
from gridwear.llm.jaccard_join import BLOCK_WEIGHT, JaccardJoin, drop_near_duplicates
from gridwear.llm.minhash import Banding
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, random_prose, random_words


@pytest.fixture(scope="module")
def texts():
    """Return chains and clusters of near-duplicates around the threshold, plus unrelated texts."""
    rng = random.Random(3)

    def replace_random_word(words):
        i = rng.randrange(len(words))
        return [*words[:i], *random_words(rng, 1), *words[i + 1 :]]

    chain = [random_words(rng, 70)]
    centre = random_words(rng, 90)
    long_doc = random_words(rng, 40_000)
    for _ in range(25):
        chain.append(replace_random_word(chain[-1]))
    variants = [
        *chain,
        *(replace_random_word(centre) for _ in range(60)),
        *[centre] * 20,
        long_doc,
        replace_random_word(long_doc),
    ]
    documents = [" ".join(words) for words in variants] + [
        random_prose(rng, 50) for _ in range(40)
    ]
    documents += [None, "", "", " \n", "Two words", "two  WORDS", "two words more"]
    documents += ["a b c d e f g h i", "a b c d e f g h", "a b c d e f g"]
    rng.shuffle(documents)
    return documents


def test_chooses_most_selective_banding_that_meets_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == (31, 6)
    assert Banding(30, 6).recall(0.8) < 0.9999 <= banding.recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


@pytest.mark.parametrize("block_weight", [BLOCK_WEIGHT, 6000])
def test_pairs_and_clusters_match_brute_force(frame, many_blocks, texts, block_weight):
    edges = brute_force.jaccard_links(texts)
    degrees = Counter(node for pair in edges for node in pair)
    components = brute_force.smallest_connected(range(len(texts)), edges)
    join = JaccardJoin(make_documents_df(frame, texts), block_weight=block_weight)
    actual = join.classes().sort("doc_id").collect()
    assert [row[:3] for row in actual] == [
        (n, components[n], degrees[n]) for n in range(len(texts))
    ]

    representatives = {row.representative_id for row in actual}
    expected = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if set(pair) <= representatives
    ]
    assert sorted(join.pairs().collect()) == sorted(expected)
    assert 0.8 in edges.values()


def test_clique_degrees_are_exact_without_pairwise_comparison(frame, monkeypatch):
    rng = random.Random(5)
    original = random_words(rng, 200)

    def make_variant(variant_id, num_edits):
        edit_positions = set(rng.sample(range(200), num_edits))
        return " ".join(
            f"x{variant_id}" if i in edit_positions else word
            for i, word in enumerate(original)
        )

    texts = [make_variant(i, 1) for i in range(300)] + [
        make_variant(-n, n) for n in (3, 4, 5)
    ]
    texts += texts[:7]
    placement_dfs = []
    original_placed = JaccardJoin._placed

    def spy_placed(join, members):
        placement_dfs.append(original_placed(join, members))
        return placement_dfs[-1]

    monkeypatch.setattr(JaccardJoin, "_placed", spy_placed)
    result_df = (
        JaccardJoin(make_documents_df(frame, texts), block_weight=10_000)
        .classes()
        .sort("doc_id")
    )
    edges = brute_force.jaccard_links(texts)
    degrees = Counter(node for pair in edges for node in pair)
    components = brute_force.smallest_connected(range(len(texts)), edges)
    expected = [(n, components[n], degrees[n]) for n in range(len(texts))]
    assert [row[:3] for row in result_df.collect()] == expected
    # The near-duplicates fill about 20 blocks, but each is compared only with the block of the three outliers.
    placement_counts = Counter(
        placement_dfs[0].dropna(subset="clique").select("node", "unit").collect()
    )
    assert len({node for node, _ in placement_counts}) == 300 and set(
        placement_counts.values()
    ) == {1}


def test_keeps_one_row_per_cluster_with_all_columns(frame):
    rows = [
        (None, "a b"),
        (None, "z"),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
    ]
    documents_df = frame(
        "doc_id int, text string, doc int, size int", [(*row, 8, 9) for row in rows]
    )
    deduplicated = drop_near_duplicates(documents_df).sort("doc_id").collect()
    assert deduplicated == [
        (None, "z", 8, 9),
        (1, "a b", 8, 9),
        (3, None, 8, 9),
        (4, None, 8, 9),
    ]


def test_clusters_duplicate_rows_and_null_ids(frame):
    documents_df = frame(
        "name string, text string", [("b", "x"), ("b", "x"), (None, "x"), ("a", "y")]
    )
    actual = JaccardJoin(documents_df, "name").classes().sort("doc_id").collect()
    assert [row[:3] for row in actual] == [
        (None, "b", 2),
        ("a", "a", 0),
        *[("b", "b", 2)] * 2,
    ]


def test_empty_input_has_no_clusters(frame):
    assert JaccardJoin(make_documents_df(frame, [])).classes().collect() == []


def test_graph_contraction_preserves_chain_and_star_components(frame):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 140)]
        + [(200, 201)]
    )
    actual = dict(
        connected_components(
            frame("a long, b long", edges), edges_per_task=15
        ).collect()
    )
    expected = brute_force.smallest_connected(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == 3
