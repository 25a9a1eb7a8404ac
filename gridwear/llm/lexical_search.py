"""Exact BM25 ranking of all documents for a set of queries, using integer scores.

A term is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
Given N documents with at least one term, L terms in total, and a term with document frequency df:

    weight = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    m      = 100 - b + (b * n * N) div L          for a document of n terms
    impact = (10 ** 9 * tf) div (1000 tf + k1 * m)  for a term that occurs tf times in it

Here b is in hundredths and k1 in tenths. A score is the sum of weight times impact over the query's
terms, so ranking is a maximum inner product search, implemented in `norm_buckets`. Queries are sent
to the document partitions in blocks of bounded size. Only term counts and each task's top results
are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
)

from gridwear.llm import ragged
from gridwear.llm.batches import map_slices
from gridwear.llm.columns import sanitize_text, with_struct_fields
from gridwear.llm.norm_buckets import BUCKET_ROWS, TopScores, Vectors
from gridwear.llm.tables import stored

QUERY_BYTES_PER_BLOCK = 8 << 20
# Number of sparse document vector entries that a task sorts at a time.
COORDINATES_PER_SHARD = 2_000_000

# Bytes added to a query's estimated size for each result that a task keeps for it.
_BYTES_PER_RESULT = 4
_TERM_COUNTS_TYPE = pa.struct(
    {
        "length": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of UTF-8 terms and each text's offsets into that array."""
    data, text_offsets = ragged.flatten_strings(texts)
    table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
    ).lower()
    lowered = np.frombuffer(data.tobytes().translate(table), np.uint8)
    in_term = lowered != 0
    is_start = np.append(True, ~in_term)
    is_start[text_offsets] = True
    is_start = is_start[:-1] & in_term
    term_offsets = np.flatnonzero(np.append(is_start[in_term], True))
    return ragged.to_binary_array(lowered[in_term], term_offsets), np.searchsorted(
        np.flatnonzero(is_start), text_offsets
    )


def _count_terms(terms: pa.Array, offsets: np.ndarray, vocabulary: pa.Array) -> Vectors:
    """Count the occurrences of each vocabulary term in each text."""
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    vocab_size = len(vocabulary) or 1
    keys = (ragged.owners(np.diff(offsets)) * vocab_size + term_ids)[term_ids >= 0]
    keys, counts = np.unique(keys, return_counts=True)
    return Vectors(
        keys % vocab_size,
        counts,
        np.searchsorted(keys, np.arange(len(offsets)) * vocab_size),
    )


def _vectorize_texts(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    terms, offsets = split_terms(texts)
    vectors = _count_terms(terms, offsets, vocabulary)
    lists = (
        ragged.to_list_array(values.astype(np.int32), vectors.bounds)
        for values in vectors[:2]
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), *lists], fields=list(_TERM_COUNTS_TYPE)
    )


def _weight_queries(queries: Vectors, doc_freqs: np.ndarray, documents: int) -> Vectors:
    """Multiply query term counts by their IDF weights, ordered by descending document frequency."""
    ratios = (2 * documents + 2) / (2 * doc_freqs + 1)
    weights = np.array(
        [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
    )
    order = np.lexsort((-doc_freqs[queries.terms], queries.owners()))
    terms = queries.terms[order]
    weighted = Vectors(terms, queries.values[order] * weights[terms], queries.bounds)
    return weighted.only((doc_freqs[terms] > 0) & (weights[terms] > 0))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (size := size + len(batch["terms"].values)) >= COORDINATES_PER_SHARD:
            yield pa.concat_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _compute_impacts(shard: pa.RecordBatch, k1_tenths: int) -> Vectors:
    sizes = pc.list_value_length(shard["terms"]).to_numpy()
    counts = shard["counts"].flatten().to_numpy().astype(np.int64)
    saturation = np.repeat(k1_tenths * shard["m"].to_numpy(), sizes)
    impacts = 10**9 * counts // (1000 * counts + saturation)
    return Vectors(
        shard["terms"].flatten().to_numpy(), impacts, ragged.offsets_from_lengths(sizes)
    )


def _search_block(
    texts: DataFrame,
    query_block: DataFrame,
    top: int,
    k1_tenths: int,
    b_percent: int,
    bucket_rows: int,
) -> DataFrame:
    """Return each partition's top documents for every query in one block."""
    query_table = query_block.toArrow().combine_chunks()
    query_ids, (terms, offsets) = query_table["id"], split_terms(
        query_table["text"].combine_chunks()
    )
    vocabulary = terms.unique()
    term_counts = map_slices(
        col("text"), lambda: partial(_vectorize_texts, vocabulary), _TERM_COUNTS_TYPE
    )
    doc_vectors = stored(with_struct_fields(texts, term_counts).drop("text"))

    num_docs, total_length = doc_vectors.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    doc_counts = (
        doc_vectors.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    queries = _weight_queries(
        _count_terms(terms, offsets, vocabulary), doc_freqs, num_docs
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = TopScores(queries, top, bucket_rows)
        for shard in _iter_shards(batches):
            top_scores.offer(
                shard["doc_id"].to_numpy(), _compute_impacts(shard, k1_tenths)
            )
        hits = np.nonzero(top_scores.scores)
        columns = query_ids.take(hits[0]), top_scores.ids[hits], top_scores.scores[hits]
        yield from pa.table(list(columns), ["query_id", "doc_id", "score"]).to_batches()

    scaled_length = col("length").cast("decimal(19, 0)") * (b_percent * num_docs)
    length_norm = (
        100 - b_percent + call_function("div", scaled_length, lit(total_length or 1))
    )
    candidates = doc_vectors.filter(
        "doc_id IS NOT NULL AND size(terms) > 0"
    ).withColumn("m", length_norm)
    id_type = query_block.schema["id"].dataType.simpleString()
    return candidates.mapInArrow(
        search_partition, f"query_id {id_type}, doc_id bigint, score bigint"
    )


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    *,
    top: int = 20,
    k1_tenths: int = 12,
    b_percent: int = 25,
    block_bytes: int = QUERY_BYTES_PER_BLOCK,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `doc_id` and `score` for each query's `top` documents.

    Only positive scores are returned, and ties are broken by the smaller integer id. Texts are not
    truncated, and null or empty texts have no terms. Every row of `documents` is a document, so a
    duplicate row is counted and returned twice; a row with a null id contributes to the corpus
    statistics but is never returned. Rows of `queries` that share an id, including null, are merged
    into one query from their distinct texts. Either table may be empty, and their other columns
    are not read. `block_bytes` and `bucket_rows` do not affect the results.
    """
    texts = documents.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    query_parts = queries.select(query_id_col, sanitize_text(query_text_col)).toDF(
        "id", "text"
    )
    merged_text = array_join(collect_set("text"), " ").alias("text")
    merged_queries = stored(query_parts.groupBy("id").agg(merged_text))
    (total_bytes,) = merged_queries.agg(
        F.sum(octet_length("text") + _BYTES_PER_RESULT * top)
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    blocks = (
        merged_queries.filter(pmod(F.hash("id"), lit(num_blocks)) == i)
        for i in range(num_blocks)
    )
    results = (
        _search_block(texts, block, top, k1_tenths, b_percent, bucket_rows)
        for block in blocks
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, results).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.filter(col("rank") <= top).select(
        "query_id", "rank", "doc_id", "score"
    )
