"""Tests that each corpus pipeline stage removes only the expected synthetic documents."""

import random

import pytest

import corpus_pipeline
from gridwear.llm.tables import stored
from tests.llm.corpus import random_prose, random_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, JUNK = range(120), range(120, 160)
COPY, NEAR_COPY, WITH_FOOTER, QUOTING, LINES, EDITED_LINES = range(200, 206)


@pytest.fixture(scope="module")
def corpus(frame, tmp_path_factory):
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    question = random_prose(rng, 30)
    unique_line = random_prose(rng, 100)
    texts = {doc_id: random_prose(rng, 150) for doc_id in CLEAN}
    texts |= {doc_id: " | ".join(random_words(rng, 80)).upper() for doc_id in JUNK}
    lines = [random_prose(rng, 30) for _ in range(6)]
    texts |= {
        LINES: "\n".join(lines),
        EDITED_LINES: "\n".join([*lines[:5], f"{lines[5]} and some more"]),
        COPY: texts[0],
        NEAR_COPY: f"{texts[1]} and some more",
        WITH_FOOTER: f"{unique_line}\n{texts[2]}!",
        QUOTING: f"{random_prose(rng, 100)} {question}",
    }
    tables = {
        "documents": frame(
            SCHEMA, [(n, text, "en", "web", len(text)) for n, text in texts.items()]
        ),
        "labels": frame(
            "doc_id long, quality int", [(n, int(n in CLEAN)) for n in range(160)]
        ),
        "benchmark": frame("item_id long, text string", [(1, question)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), texts | {WITH_FOOTER: unique_line}


def test_each_stage_removes_expected_documents(spark, corpus):
    data_dir, texts = corpus
    docs_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), set(
        texts
    )
    removed_ids_by_stage = JUNK, [COPY], [NEAR_COPY, EDITED_LINES], [QUOTING]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs_df, remaining_ids = stored(
            stage(spark, docs_df, data_dir)
        ), remaining_ids - set(removed_ids)
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)
    assert set(docs_df.collect()) == {
        (n, texts[n], "en", "web", len(texts[n])) for n in remaining_ids
    }


def test_run_encodes_retained_documents(spark, corpus, tiktoken_encoder):
    (data_dir, texts), encode = corpus, tiktoken_encoder()
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert all(row.round_trips for row in rows)
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: encode(texts[doc_id]) for doc_id in (*CLEAN, WITH_FOOTER, LINES)
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, frame, corpus, name, stage
):
    data_dir, texts = corpus
    long_text = random_prose(random.Random(1), 60_000)
    rows = [
        (None, texts[5]),
        (1, None),
        (2, ""),
        (3, texts[6]),
        (3, texts[6]),
        (4, long_text),
    ]
    schema = (
        f"{SCHEMA}, score string, contaminated string, n_lines string, token_ids string"
    )
    docs_df = frame(
        schema, [(*row, None, None, None, "x", "x", "x", "x") for row in rows]
    )
    result_df = stage(spark, docs_df, data_dir)
    ids = [row.doc_id for row in result_df.collect()]
    assert {None, 3, 4} <= set(ids) and ids.count(3) == (
        1 if name == "near_dedup" else 2
    )
    assert name == "quality_filter" or {1, 2} <= set(ids)
    assert (
        name == "bpe_encoding"
        or tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    )
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
