"""Corpus-wide line deduplication, matching exactly or within a bounded edit distance.

Two lines within k edits become equal after deleting at most k characters from each, so the
similarity join can run as an equi-join on hashed deletion variants:

1. Deduplicate identical lines with an aggregation that keeps the first occurrence, regardless of
   how frequent the line is.
2. Split each line into k + 1 segments, at least one of which is unchanged by k edits. A line that
   shares no segment with a line of similar length cannot match and is pruned.
3. Emit all deletion variants of the remaining lines, each with its gaps (deletion positions).
   Lines with the same variant and gaps differ only at those gaps, so the earliest represents the
   group. Each line is joined to these few representatives instead of all lines with its variant.
4. Verify the edit distance of each candidate pair and drop the later line of each match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridwear.llm import ragged
from gridwear.llm.columns import (
    document_key,
    let,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from gridwear.llm.tables import bloom_filter_by_key, stored, filter_duplicate_keys
from gridwear.operators.joins import salted_join

_VARIANTS_PER_BATCH = 200_000


def _encode_code_points(line: str) -> np.ndarray:
    return np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(
        1
    )


def is_within_edit_distance(left: np.ndarray, right: np.ndarray, edits: int) -> bool:
    """Check whether the Levenshtein distance is at most `edits`, in time linear in the length."""
    if abs(len(left) - len(right)) > edits:
        return False
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if len(mismatches) + abs(len(left) - len(right)) <= edits:
        return True
    pos = mismatches[0]
    steps = ((1, 0), (0, 1), (1, 1))
    return any(
        is_within_edit_distance(left[pos + i :], right[pos + j :], edits - 1)
        for i, j in steps
    )


def _deletion_variants(
    codes: np.ndarray, edits: int, start: int, gaps: np.ndarray
) -> Iterator[tuple]:
    """Yield the hashes and gaps of the variants with 1 to `edits` deletions at or after `start`.

    Deleting any character in a run of identical characters gives the same variant, so a gap is
    encoded as the run's start and length.
    """
    if not edits or start >= len(codes):
        return
    prefix_hashes = ragged.prefix_sums(codes * ragged.base_powers(len(codes)))
    run_bounds = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1], True])
    run_starts = run_bounds[:-1][run_bounds[1:] > start]
    run_ends = run_bounds[1:][run_bounds[1:] > start]
    hashes = prefix_hashes[run_starts] + (
        prefix_hashes[-1] - prefix_hashes[run_starts + 1]
    ) * ragged.base_power(-1)
    gaps = ragged.splitmix64(gaps) + ((run_ends - run_starts) << 32 | run_starts).view(
        np.uint64
    )
    yield hashes, gaps
    for i, run_start in enumerate(run_starts if edits > 1 else ()):
        yield from _deletion_variants(
            np.delete(codes, run_start), edits - 1, run_start, gaps[i : i + 1]
        )


def _deletion_neighbourhood(line: str, edits: int) -> Iterator[tuple]:
    codes = _encode_code_points(line)
    no_gaps = np.zeros(1, np.uint64)
    yield (codes * ragged.base_powers(len(codes))).sum(keepdims=True), no_gaps
    yield from _deletion_variants(codes, edits, 0, no_gaps)


def _emit_variants(
    edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(positions: pa.Array, chunks: list[tuple]) -> pa.RecordBatch:
        rows, hashes, gaps = zip(*chunks)
        hash_columns = [
            np.concatenate(column).view(np.int64) for column in (hashes, gaps)
        ]
        variant_positions = positions.take(
            np.repeat(rows, [len(chunk) for chunk in hashes])
        )
        return pa.record_batch(
            [variant_positions, *hash_columns], ["place", "variant", "gaps"]
        )

    for batch in batches:
        chunks, num_variants = [], 0
        for row, line in enumerate(batch["line"]):
            for hashes, gaps in _deletion_neighbourhood(line.as_py(), edits):
                chunks.append((row, hashes, gaps))
                if (num_variants := num_variants + len(hashes)) >= _VARIANTS_PER_BATCH:
                    yield build_batch(batch["place"], chunks)
                    chunks, num_variants = [], 0
        if chunks:
            yield build_batch(batch["place"], chunks)


def _verify_pairs(
    edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["line"], batch["earlier_line"])
        is_match = [
            is_within_edit_distance(
                _encode_code_points(a.as_py()), _encode_code_points(b.as_py()), edits
            )
            for a, b in pairs
        ]
        yield batch.select(["place"]).filter(pa.array(is_match, pa.bool_()))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _segment_keys(line: Column, length: Column, edits: int, min_chars: int) -> Column:
    """Build blocking keys such that any two lines within `edits` share at least one.

    The shorter line's length determines the segments. The first and last segments are anchored to
    the ends of the line; the others may shift by up to `edits`.
    """
    keys = []
    for shorter_length in (length - delta for delta in range(edits + 1)):
        size = floor(shorter_length / (edits + 1)).cast("int")
        starts = [(0, lit(0)), (edits, length - size)]
        starts += [
            (n, n * size + shift)
            for n in range(1, edits)
            for shift in range(-edits, edits + 1)
        ]
        keys += [
            when(
                shorter_length >= min_chars,
                xxhash64(shorter_length, lit(n), line.substr(start + 1, size)),
            )
            for n, start in starts
        ]
    return array_distinct(array_compact(array(*keys)))


def _first_occurrences(texts_df: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Return each distinct line's first position and segment keys, without shuffling any text."""
    lines_df = texts_df.select(
        "doc", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines_df = lines_df.withColumn("line", _trim_line(col("line"))).withColumn(
        "length", F.length("line")
    )
    hashed_df = lines_df.filter("line != ''").select(
        xxhash64("line").alias("hash"),
        xxhash64("length", "line").alias("second_hash"),
        struct(
            struct("doc", "number").alias("place"),
            _segment_keys(col("line"), col("length"), edits, min_chars).alias(
                "segments"
            ),
        ).alias("found"),
    )
    first_occurrences_df = hashed_df.groupBy("hash", "second_hash").agg(
        F.min("found").alias("first")
    )
    return stored(first_occurrences_df.select("first.*"))


def _find_candidate_lines(
    texts_df: DataFrame, first_occurrences_df: DataFrame
) -> DataFrame:
    """Return the position and text of each distinct line that shares a segment key with another."""
    segments_df = first_occurrences_df.select(
        "place", explode("segments").alias("segment")
    )
    positions_df = filter_duplicate_keys(segments_df, "segment").select("place.*")
    candidates_df = stored(
        positions_df.groupBy("doc").agg(collect_set("number").alias("numbers"))
    )

    def select_candidates(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda n: struct(n.alias("number"), _trim_line(lines[n]).alias("line")),
        )

    docs_df = (
        bloom_filter_by_key(texts_df, candidates_df, "doc")
        .dropDuplicates(["doc"])
        .join(candidates_df, "doc")
    )
    lines_df = docs_df.select(
        "doc", inline(let(split("text", "\n"), select_candidates))
    )
    return stored(lines_df.select(struct("doc", "number").alias("place"), "line"))


def _find_near_duplicate_lines(lines_df: DataFrame, edits: int) -> DataFrame:
    """Return the positions of the distinct lines that are within `edits` of an earlier line."""
    schema = (
        StructType([lines_df.schema["place"]])
        .add("variant", "long")
        .add("gaps", "long")
    )
    variants_df = stored(lines_df.mapInArrow(partial(_emit_variants, edits), schema))
    shared_variants_df = stored(filter_duplicate_keys(variants_df, "variant"))
    representatives_df = shared_variants_df.groupBy("variant", "gaps").agg(
        F.min("place").alias("earlier")
    )
    joined_df = salted_join(
        shared_variants_df.drop("gaps"),
        representatives_df.drop("gaps"),
        ["variant"],
        "inner",
    )
    pairs_df = stored(
        joined_df.filter("earlier < place").select("place", "earlier").distinct()
    )
    earlier_lines_df = lines_df.toDF("earlier", "earlier_line")
    line_pairs_df = salted_join(pairs_df, earlier_lines_df, ["earlier"], "inner").join(
        lines_df, "place"
    )
    return line_pairs_df.mapInArrow(
        partial(_verify_pairs, edits), StructType([line_pairs_df.schema["place"]])
    )


def _rebuild_text(
    lines: Column, first_indices: Column, near_duplicate_indices: Column
) -> Column:
    blank_index_or_null = transform(
        lines, lambda line, i: when(_trim_line(line) == "", i)
    )

    def build_result(blank_indices: Column) -> Column:
        kept_indices = sort_array(
            concat(array_except(first_indices, near_duplicate_indices), blank_indices)
        )
        non_blank_count = (F.size(lines) - F.size(blank_indices)).cast("long")
        return struct(
            array_join(transform(kept_indices, lambda i: lines[i]), "\n").alias("text"),
            non_blank_count.alias("n_lines"),
            (non_blank_count - F.size(first_indices)).alias("n_exact_repeats"),
            F.size(near_duplicate_indices).cast("long").alias("n_near_repeats"),
        )

    return let(array_compact(blank_index_or_null), build_result)


def drop_repeated_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    max_edits: int = 1,
    min_chars: int = 1,
) -> DataFrame:
    """Remove lines that are within `max_edits` of any earlier line in the corpus.

    An edit inserts, deletes or replaces one character. Lines are ordered by document id, then by
    position in the text, and compared after trimming spaces, tabs and carriage returns. An earlier
    line counts as a match even if it is itself removed. Near-duplicate matching applies to every
    line by default; lines shorter than `min_chars` match only exact duplicates. A line of n
    characters has about n ** max_edits variants, so values above 1 suit short lines only.

    `text_col` is rewritten, and `n_lines` (non-blank), `n_exact_repeats` and `n_near_repeats` are
    added or replaced. All rows, other columns and blank lines are preserved. Null text stays null,
    and a text with every line removed becomes empty. There is no limit on line or text length.
    Null ids sort last, and a hash of the text breaks ties between equal ids. Rows with the same id
    and text are treated as one document and get the same result. Empty input gives empty output.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    doc_key = document_key(id_col, text_col)
    text = sanitize_text(text_col)
    texts_df = documents.select(doc_key.alias("doc"), text.alias("text"))
    first_occurrences_df = _first_occurrences(texts_df, max_edits, min_chars)
    flags_df = first_occurrences_df.select("place.*", lit(False).alias("is_near"))
    if max_edits:
        near_duplicates_df = _find_near_duplicate_lines(
            _find_candidate_lines(texts_df, first_occurrences_df), max_edits
        )
        flags_df = flags_df.union(near_duplicates_df.select("place.*", lit(True)))

    doc_col, first_indices_col, near_indices_col, result_col = (
        temp_column_name() for _ in range(4)
    )
    doc_indices_df = flags_df.groupBy(col("doc").alias(doc_col)).agg(
        collect_set("number").alias(first_indices_col),
        collect_set(when(col("is_near"), col("number"))).alias(near_indices_col),
    )
    index_arrays = [
        coalesce(name, array()) for name in (first_indices_col, near_indices_col)
    ]
    deduped_df = documents.join(
        doc_indices_df, doc_key == col(doc_col), "left"
    ).withColumn(
        result_col,
        let(split(text, "\n"), lambda lines: _rebuild_text(lines, *index_arrays)),
    )
    deduped_df = deduped_df.withColumn(
        text_col, when(col(text_col).isNotNull(), col(result_col).text)
    )
    result_df = with_struct_fields(deduped_df, col(result_col).dropFields("text"))
    return result_df.drop(doc_col, first_indices_col, near_indices_col, result_col)
