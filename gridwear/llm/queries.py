"""Queries that run each corpus operator over a full table with its production settings.

The data directory contains the Parquet tables `documents` (doc_id, text), `labels` (doc_id,
quality), `benchmark` (item_id, text), `embeddings` (vec_id, embedding, label) and `pages` (page_id,
url, html). Large outputs are returned as SHA-256 digests so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from gridwear.llm.alignment import TokenAlignment
from gridwear.llm.bpe import ByteBpe
from gridwear.llm.columns import sanitize_text
from gridwear.llm.decontamination import find_contamination
from gridwear.llm.embedding_dedup import EmbeddingDuplicates
from gridwear.llm.jaccard_join import JaccardJoin
from gridwear.llm.lexical_search import rank_documents
from gridwear.llm.licences import fit_licence_model
from gridwear.llm.line_dedup import drop_repeated_lines
from gridwear.llm.main_text import extract_main_text
from gridwear.llm.neighbours import PermutationIndex
from gridwear.llm.pii import generate_training_texts, fit_pii_model
from gridwear.llm.pii_candidates import BASE_GENERATORS
from gridwear.llm.pretokens import resolve_tokenizer_path
from gridwear.llm.quality import QualityModel, fit_quality_model
from gridwear.llm.token_counts import TokenCounter
from gridwear.llm.vocabularies import Vocabulary
from gridwear.sources.inputs import spread

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
QUALITY_THRESHOLD = 0.3
HOLDOUT_MODULUS = 5
QUERY_SAMPLE_MODULUS = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`, repartitioning across all cores if it is one small file."""
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.parquet(path)
    return spread(df, path, df.columns[:1])


def is_held_out() -> Column:
    """Return a predicate for documents held out from training to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~is_held_out()))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence families and the supporting notices as JSON."""
    documents = _read_documents(spark, data_dir)
    scanned_df = fit_licence_model(documents).scan(documents)
    return scanned_df.select(
        "doc_id",
        array_join("licences", ",").alias("licences"),
        size("notices").cast("long").alias("n_notices"),
        to_json("notices").alias("notices"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe.load(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    return tokenizer.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin(_read_documents(spark, data_dir)).classes()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counter = TokenCounter.load(resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return counter.count(_read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product, using every 20th embedding as a query."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_MODULUS == 0)
    return PermutationIndex.build(embeddings).search(queries)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [generator.kind for generator in BASE_GENERATORS]
    model = fit_pii_model(generate_training_texts(spark))
    return model.redact(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
        size("pii_spans").cast("long").alias("n_spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = _read_documents(spark, data_dir)
    scored_df = train_quality_model(spark, documents, data_dir).score(documents)
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and count the removals per document."""
    deduplicated_df = drop_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "text", "n_lines", "n_exact_repeats", "n_near_repeats"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    ranked_df = rank_documents(_read_documents(spark, data_dir), benchmark)
    return ranked_df.withColumnRenamed("query_id", "item_id")


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarise how each document's byte-level and SentencePiece tokens align, and how typically."""
    paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, PIECE_FILE)
    )
    alignment = TokenAlignment(
        _read_documents(spark, data_dir), *map(Vocabulary.load, paths)
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return alignment.summaries().withColumn("groups_sha256", digest).drop("groups")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the one to keep per cluster."""
    return EmbeddingDuplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    ).components()
