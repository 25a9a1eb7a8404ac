"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output. All but the last return only the document columns
and drop any others. Empty input produces empty output. Each stage's output is checkpointed to the
shared scratch directory, so little has to be recomputed if an executor is lost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from gridwear.llm import queries
from gridwear.llm.bpe import ByteBpe
from gridwear.llm.columns import sanitize_text
from gridwear.llm.decontamination import find_contamination
from gridwear.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from gridwear.llm.line_dedup import drop_repeated_lines
from gridwear.llm.pretokens import resolve_tokenizer_path
from gridwear.llm.tables import stored
from gridwear.sources.scratch import new_scratch_path, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*(name for name in DOCUMENT_COLUMNS if name in df.columns))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, scoring every passage without truncation.

    Null is scored as empty, and duplicate rows get the same result. With no labels, keep all rows.
    """
    scored_df = queries.train_quality_model(spark, docs, sf_dir).score(
        _select_document_columns(docs)
    )
    return _select_document_columns(
        scored_df.filter(col("score") >= queries.QUALITY_THRESHOLD)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines of any length, and drop documents whose lines are all removed.

    Null and blank texts are kept. Rows with the same id and text count as one document and are
    kept or dropped together.
    """
    deduped_df = drop_repeated_lines(_select_document_columns(docs))
    retained_df = deduped_df.filter(
        "n_lines = 0 OR n_lines > n_exact_repeats + n_near_repeats"
    )
    return _select_document_columns(
        retained_df.withColumn("n_chars", length("text").cast("long"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each cluster of near-duplicate documents.

    Line deduplication has already removed the lines a near duplicate shared with its original, so
    the two are no longer similar. Documents are therefore compared first on their source text and
    then on their current text. Texts without words are not clustered, and rows with the same id
    and text are deduplicated to one.
    """
    source_df = queries.read_corpus_table(spark, sf_dir, "documents")
    clusters_df = JaccardJoin(
        source_df.join(docs.select("doc_id"), "doc_id", "semi")
    ).classes()
    duplicate_ids_df = stored(clusters_df.filter("class_id < doc_id").select("doc_id"))
    return drop_near_duplicates(
        _select_document_columns(docs).join(duplicate_ids_df, "doc_id", "anti")
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents, of any length, in which at least 5% of the text overlaps the benchmark.

    Null texts and texts without words are kept, and duplicate rows get the same result.
    """
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return _select_document_columns(
        find_contamination(_select_document_columns(docs), benchmark_df).filter(
            "NOT contaminated"
        )
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each full text to token ids, and check that they decode back to the same text.

    Null and empty texts have no tokens. Every row is kept, including duplicates.
    """
    tokenizer = ByteBpe.load(resolve_tokenizer_path(queries.RANK_FILE))
    return tokenizer.round_trip(docs).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, and return the final output."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
