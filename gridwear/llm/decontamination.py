"""Detect benchmark questions and answers in training documents.

Texts are tokenized into words (runs of ASCII letters, digits and non-ASCII characters), with A to Z
lowercased. Every window of consecutive words (n-gram) from every benchmark item is added to one
Aho-Corasick automaton. It is built once, cached by each Python worker across tasks, and run once
over each normalized text. Documents are not shuffled.

A benchmark too large for one automaton is sharded across several. Each shard scans the corpus in a
separate pass and the hits are joined back, which gives the same result.
"""

import math
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from gridwear.llm import ragged
from gridwear.llm.batches import map_slices
from gridwear.llm.columns import (
    let,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from gridwear.llm.tables import stored
from gridwear.llm.word_automaton import STATE_BYTES, UNKNOWN, WordAutomaton
from gridwear.operators.joins import salted_join

# Memory budget for one automaton in each worker: about 1,150,000 windows of 13 words.
AUTOMATON_BYTES = 256 << 20
# Items are split into passages of this many windows, so even a single huge item can be sharded.
PASSAGE_WINDOWS = 500

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_HITS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hit_spans", pa.list_(_SPAN_TYPE)),
        ("items", pa.list_(pa.string())),
    ]
)


def _split_into_passages(
    benchmark: DataFrame, id_col: str, text_cols: Sequence[str], window_words: int
) -> DataFrame:
    """Split each item's words into passages that overlap so every window is fully contained in one."""

    def split_words(words: Column) -> Column:
        last_start = greatest(size(words) - window_words + 1, lit(1))
        starts = sequence(lit(1), last_start, lit(PASSAGE_WINDOWS))
        return transform(
            starts,
            lambda start: F.slice(words, start, PASSAGE_WINDOWS + window_words - 1),
        )

    texts = benchmark.select(
        col(id_col).cast("string").alias("item"),
        explode(array(*map(sanitize_text, text_cols))).alias("text"),
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    passages = explode(
        let(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0), split_words)
    )
    return (
        texts.select(passages.alias("words"), "item")
        .filter("size(words) > 0")
        .distinct()
    )


def _estimate_automaton_bytes(window_words: int) -> Column:
    """Estimate the bytes a passage adds to an automaton, assuming that no states are shared."""
    num_windows = greatest(size("words") - window_words + 1, lit(1)).cast("long")
    # Count the per-window entries as one extra state.
    num_states = num_windows * (least(size("words"), lit(window_words)) + 1)
    return num_states * STATE_BYTES + octet_length(concat_ws(" ", "words", "item"))


def _tokenize_normalized(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the normalized words of all texts as a flat array, and each text's offsets into it."""
    data, offsets = ragged.flatten_strings(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    word_lists = pc.ascii_split_whitespace(
        ragged.to_binary_array(normalized, offsets).view(pa.string())
    )
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty).dictionary_encode(),
        ragged.offsets_from_lengths(non_empty)[word_lists.offsets],
    )


def _word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in the original text, in code points."""
    normalized = np.frombuffer(text.translate(_BYTE_NORMALIZATION_TABLE), np.uint8)
    in_word = normalized[(normalized & 0xC0) != 0x80] != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


@dataclass(frozen=True)
class _Scanner:
    """Scans texts using an automaton, its vocabulary and an inverted index from windows to items."""

    automaton: WordAutomaton
    vocabulary: pa.Array
    item_ids: pa.Array
    holders: pa.ListArray

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = _tokenize_normalized(texts)
        word_ids = (
            pc.index_in(words.dictionary, self.vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        matches = self.automaton.scan(
            np.insert(word_ids[words.indices], offsets[1:], UNKNOWN)
        )
        starts = offsets + np.arange(len(offsets))
        results = [(count, [], []) for count in np.diff(offsets).tolist()]
        for row in np.unique(
            np.searchsorted(starts, np.flatnonzero(matches >= 0), "right") - 1
        ):
            text = texts[row].as_buffer().to_pybytes()
            results[row] = self._hits(text, matches[starts[row] : starts[row + 1] - 1])
        return pa.array(results, _HITS_TYPE)

    def _hits(
        self, text: bytes, matches: np.ndarray
    ) -> tuple[int, list[tuple], list[str]]:
        """Return a text's word count, hit spans and item ids, given the longest match ending at each word."""
        match_ends = np.flatnonzero(matches >= 0) + 1
        windows = matches[match_ends - 1]
        bincount = partial(np.bincount, minlength=len(matches) + 1)
        is_hit = (
            np.cumsum(
                bincount(match_ends - self.automaton.sizes[windows])
                - bincount(match_ends)
            )
            > 0
        )
        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
        )
        word_starts, word_ends = _word_offsets(text)
        spans = list(
            zip(
                span_starts,
                span_ends,
                word_starts[span_starts],
                word_ends[span_ends - 1],
            )
        )
        item_indices = (
            self.holders.take(self.automaton.with_suffixes(windows)).flatten().unique()
        )
        return (
            len(matches),
            spans,
            sorted(self.item_ids.take(item_indices).drop_null().to_pylist()),
        )


def _build_scanner(passages: pa.Table, window_words: int) -> _Scanner:
    """Build a scanner for all windows of `window_words` words in the given passages."""
    word_lists = passages["words"].combine_chunks()
    words = word_lists.flatten().cast(pa.string()).dictionary_encode()
    items = passages["item"].combine_chunks().dictionary_encode("encode")
    lengths = word_lists.value_lengths().to_numpy()
    window_counts = np.maximum(lengths - window_words + 1, 1)
    starts = ragged.concat_ranges(
        ragged.offsets_from_lengths(lengths)[:-1], window_counts
    )
    sizes = np.repeat(np.minimum(lengths, window_words), window_counts)
    automaton, windows = WordAutomaton.build(words.indices.to_numpy(), starts, sizes)
    items_by_window = np.repeat(items.indices.to_numpy(), window_counts)[
        np.argsort(windows)
    ]
    inverted_index = ragged.to_list_array(
        items_by_window, ragged.offsets_from_lengths(np.bincount(windows))
    )
    return _Scanner(automaton, words.dictionary, items.dictionary, inverted_index)


def _scan(text: Column, passages: DataFrame, window_words: int) -> Column:
    """Return a column of hits against `passages`, which must already be sized to fit one automaton."""
    automaton, *tables = vars(_build_scanner(passages.toArrow(), window_words)).values()
    # Broadcast variables pickle classes by reference rather than by value, so broadcast only arrays.
    broadcast = passages.sparkSession.sparkContext.broadcast((vars(automaton), tables))

    def create_scanner() -> _Scanner:
        arrays, lookups = broadcast.value
        return _Scanner(WordAutomaton(**arrays), *lookups)

    return map_slices(text, create_scanner, _HITS_TYPE)


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def add_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged_span = struct(
            last.first_word.alias("first_word"),
            greatest(last.end_word, span.end_word).alias("end_word"),
            last.start.alias("start"),
            greatest(last.end, span.end).alias("end"),
        )
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        return when(span.first_word <= last.end_word, extended).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), F.slice(spans, 1, 0), add_span)


def _add_hits(
    scanned: DataFrame, text: Column, hits_col: str, scans: Iterable[Column]
) -> DataFrame:
    """Merge hits from the remaining automata into `hits_col`, using one pass per automaton."""
    key_col = temp_column_name()
    extra_col = temp_column_name()
    keyed = scanned.withColumn(key_col, sha2(text, 256))
    shard_results = [
        stored(keyed.select(key_col, scan.alias(extra_col))) for scan in scans
    ]
    matches = (
        reduce(DataFrame.union, shard_results)
        .select(key_col, f"{extra_col}.*")
        .filter("size(hit_spans) > 0")
    )
    agg_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("hit_spans", "items")
    ]
    hits_by_key = (
        matches.distinct().groupBy(key_col).agg(struct(*agg_exprs).alias(extra_col))
    )
    hits = col(hits_col)
    extra_hits = col(extra_col)
    merged = struct(
        hits.n_words.alias("n_words"),
        _merge_spans(concat(hits.hit_spans, extra_hits.hit_spans)).alias("hit_spans"),
        sort_array(array_union(hits["items"], extra_hits["items"])).alias("items"),
    )
    joined = salted_join(keyed, hits_by_key, [key_col])
    return joined.withColumn(
        hits_col, when(extra_hits.isNull(), hits).otherwise(merged)
    ).drop(key_col, extra_col)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    *,
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    window_words: int = 13,
    min_hit_share: float = 0.05,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its benchmark overlap and flag contaminated documents.

    Each of `item_text_cols`, such as a question and its answer, is split into sliding windows of
    `window_words` words. A shorter text yields one window, and a text without words yields none. A
    document word is a hit if it is inside any matching window. These columns are added or replaced:

    - `n_words`, `n_hit`: the total number of words and the number of hits;
    - `hit_spans`: runs of consecutive hits, as word indices and as code point offsets into the
      original text, zero-based and end-exclusive;
    - `items`: the distinct ids of the matched items, as sorted strings. Items with a null id
      produce hits but are not listed;
    - `contaminated`: whether there are hits and they make up at least `min_hit_share` of the words.

    Null and empty texts have no words and are never flagged, and an empty benchmark flags nothing.
    Texts are scanned without truncation, and all rows are preserved.
    """
    passages = _split_into_passages(
        benchmark, item_id_col, item_text_cols, window_words
    )
    num_passages, total_bytes = passages.agg(
        F.count("*"), F.sum(_estimate_automaton_bytes(window_words))
    ).first()
    num_shards = (
        min(num_passages, math.ceil(total_bytes / automaton_bytes))
        if num_passages
        else 1
    )
    if num_shards > 1:
        passages = stored(passages)

    text = sanitize_text(text_col)
    hits_col = temp_column_name()
    shard = pmod(xxhash64("words", "item"), lit(num_shards))
    scans = (
        _scan(text, passages.filter(shard == shard_id), window_words)
        for shard_id in range(num_shards)
    )
    scanned = documents.withColumn(hits_col, next(scans))
    if num_shards > 1:
        scanned = _add_hits(scanned, text, hits_col, scans)

    hits = col(hits_col)
    zero = lit(0).cast("long")
    n_hit = aggregate(
        hits.hit_spans, zero, lambda acc, span: acc + span.end_word - span.first_word
    )
    is_contaminated = (n_hit > 0) & (try_divide(n_hit, hits.n_words) >= min_hit_share)
    result = hits.withField("n_hit", n_hit).withField("contaminated", is_contaminated)
    return with_struct_fields(scanned, result).drop(hits_col)
