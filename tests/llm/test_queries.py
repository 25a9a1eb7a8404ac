"""Row-level tests of the queries over a directory of tables against reference implementations."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridwear.llm import queries, statements
from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.brute_force import sha256


@pytest.fixture(scope="module")
def table(small_dir):
    def read_as_dict(name, *columns):
        rows = pq.read_table(
            f"{small_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
        return dict(sorted(tuple(row.values()) for row in rows))

    return read_as_dict


@pytest.fixture(scope="module")
def texts(table):
    return table("documents", "doc_id", "text")


@pytest.fixture
def result(spark, small_dir):
    return lambda query: {row[0]: row[1:] for row in query(spark, small_dir).collect()}


def test_licence_scan(result, texts):
    licence_by_phrase = {
        "All rights reserved": "all-rights-reserved",
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General Public License": "gpl",
        "MIT License": "mit",
    }
    expected = {
        n: ",".join(licence for p, licence in licence_by_phrase.items() if p in text)
        for n, text in texts.items()
    }
    assert {n: row[0] for n, row in result(queries.licence_scan).items()} == expected
    assert any(expected.values())


def test_bpe_round_trip(result, texts, tiktoken_encoder):
    encoded = dict(zip(texts, map(tiktoken_encoder(), texts.values())))
    assert result(queries.bpe_round_trip) == {
        doc_id: (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(texts[doc_id]),
        )
        for doc_id, token_ids in encoded.items()
    }


def test_jaccard_classes(result, texts):
    ids = list(texts)
    edges = [(ids[a], ids[b]) for a, b in brute_force.jaccard_links(texts.values())]
    components = brute_force.smallest_connected(ids, edges)
    expected = {
        doc_id: (components[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id in ids
    }
    assert {
        doc_id: row[:2] for doc_id, row in result(queries.jaccard_classes).items()
    } == expected


def test_benchmark_contamination(result, table, texts):
    items = table("benchmark", "item_id", "text").items()
    expected = {
        doc_id: brute_force.contamination(text, items) for doc_id, text in texts.items()
    }
    assert result(queries.benchmark_contamination) == {
        doc_id: (
            n_words,
            n_hits,
            len(matches),
            sha256(",".join(matches)),
            is_contaminated,
        )
        for doc_id, (n_words, n_hits, matches, is_contaminated) in expected.items()
    }


def test_token_counts(result, texts, library_count):
    assert result(queries.token_counts) == {
        doc_id: (len(text.encode()), library_count(text), library_count(text) > 512)
        for doc_id, text in texts.items()
    }


def test_nearest_neighbours(spark, small_dir, table):
    embeddings = table("embeddings", "vec_id", "embedding")
    ids = list(embeddings)
    vectors = np.array(list(embeddings.values()))
    query_indices = [i for i, vec_id in enumerate(ids) if vec_id % 20 == 0]
    expected = {
        (ids[i], ids[j]) for i in query_indices for j in brute_force.nearest(vectors, i)
    }
    actual = (
        queries.nearest_neighbours(spark, small_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_personal_data(result, texts):
    for doc_id, (*counts, digest, spans, n_spans) in result(
        queries.personal_data
    ).items():
        base_spans = brute_force.base_spans(texts[doc_id])
        span_strings, pii_types = [":".join(map(str, span)) for span in base_spans], [
            span[0] for span in base_spans
        ]
        assert counts == [
            pii_types.count(pii_type) for pii_type in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(span_strings)) and set(span_strings) <= set(
            spans.split(",")
        )
        assert n_spans == spans.count(":") / 2
        has_secret = any(
            marker in texts[doc_id] for marker in ("AKIA", "password=", "token =")
        )
        assert ("secret" in spans) == has_secret


def test_quality_scores(result, table, texts):
    labels = table("labels", "doc_id", "quality")
    scores = result(queries.quality_scores)
    assert scores.keys() == texts.keys()
    assert (
        np.mean([scores[n][2] == label for n, label in labels.items() if scores[n][0]])
        >= 0.85
    )


def test_held_out_labels_do_not_affect_quality_scores(
    spark, result, small_dir, tmp_path
):
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.loc[is_held_out, "quality"] = 1 - labels.quality
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    scores_after_flip = {
        row[0]: row[1:]
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    }
    assert scores_after_flip == result(queries.quality_scores)
    assert [
        scores_after_flip[doc_id][0] for doc_id in labels.doc_id
    ] == is_held_out.tolist() and is_held_out.any()


def test_line_dedup(result, texts):
    rows = result(queries.line_dedup)
    retained_lines = [
        line for text, *_ in rows.values() for line in text.split("\n") if line
    ]
    distinct_lines = {line for text in texts.values() for line in text.split("\n")}
    assert (
        len(retained_lines)
        == len(set(retained_lines))
        == len(distinct_lines) - sum(row[3] for row in rows.values())
    )


def test_page_texts(result, table):
    pages = table("pages", "page_id", "html")
    for page_id, (_, text, n_chars) in result(queries.page_texts).items():
        assert text == brute_force.extract_article(pages[page_id]) and n_chars == len(
            text
        )


def test_ranked_search(spark, small_dir):
    actual = queries.ranked_search(spark, small_dir).toArrow()
    assert_same_rows(actual, run_sql(statements.RANKED_SEARCH_SQL, small_dir))
    assert actual.num_rows


def test_token_alignment(result, texts, both_tokenisations):
    expected = brute_force.alignments(list(map(both_tokenisations, texts.values())))
    assert result(queries.token_alignment) == {
        doc_id: (*metrics, groups and sha256(groups))
        for doc_id, (*metrics, groups) in zip(texts, expected)
    }


def test_embedding_duplicates(spark, small_dir, tmp_path):
    # The table has no near duplicates, so generate some by perturbing its first vectors.
    source_df = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    perturb_expr = (
        "transform(embedding, (x, at) -> float(x + 0.06 * sin(at * step + vec_id)))"
    )
    duplicates_df = source_df.where("vec_id < 30").selectExpr(
        "*", "explode(sequence(1, 4)) AS step"
    )
    duplicates_df = duplicates_df.selectExpr(
        "vec_id + 100000 * step", perturb_expr, "if(step = 4, NULL, label)"
    )
    source_df.union(duplicates_df).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = queries.embedding_duplicates(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_sql(statements.EMBEDDING_DUPLICATES_SQL, tmp_path))
    assert {0, 1, 3} <= set(actual["n_links"].to_pylist())


@pytest.mark.parametrize("query", [queries.licence_scan, queries.personal_data])
def test_native_scans_avoid_shuffles_and_python_udfs(spark, small_dir, capsys, query):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Pandas"))
