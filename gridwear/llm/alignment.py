"""Token alignment between two tokenizers over a corpus, for transferring a model between them.

Texts are encoded once and their packed ids are materialized. Each later pass recomputes the
overlaps with `merge_path`, which is cheaper than storing or shuffling them. Only partial counts of
id pairs are shuffled. The most frequent pairs are looked up through a size-limited broadcast, and
the remaining pairs, which are too rare to cause skew, through a join.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    concat,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    when,
)

from gridwear.llm import ragged
from gridwear.llm.batches import map_slices, iter_slices
from gridwear.llm.columns import sanitize_text, with_struct_fields
from gridwear.llm.merge_path import STEPS_PER_PARTITION, find_overlaps
from gridwear.llm.tables import stored
from gridwear.llm.vocabularies import MultiVocabularyEncoder, Vocabulary

MAX_BROADCAST_PAIRS = 2_000_000

_SLICE_BYTES = 1 << 18
_ENCODED_TYPE = pa.struct({"a": pa.binary(), "b": pa.binary()})
# The separator after an id: within one side of a group, after side A, after side B, at end of text.
_SEPARATORS = (",", "|", ";", "")


class _AlignedBatch:
    """The tokens and links of a batch of encoded documents, concatenated into flat arrays."""

    def __init__(self, rows: pa.RecordBatch, a: tuple, b: tuple, steps: int):
        (self.a_ids, self.a_bounds, self.a_ends), (
            self.b_ids,
            self.b_bounds,
            self.b_ends,
        ) = (
            self._unpack(rows["a"], *a),
            self._unpack(rows["b"], *b),
        )
        self.rows, self.links = rows, find_overlaps(self.a_ends, self.b_ends, steps)
        self.link_bounds = np.searchsorted(self.links.a, self.a_bounds)
        self.pairs = self.a_ids[self.links.a] * len(b[0]) + self.b_ids[self.links.b]

    @staticmethod
    def _unpack(
        packed_ids: pa.Array, token_lengths: np.ndarray, id_type: np.dtype
    ) -> tuple[np.ndarray, ...]:
        data, offsets = ragged.flatten_strings(packed_ids)
        ids = data.view(id_type).astype(np.int64)
        return ids, offsets // id_type.itemsize, token_lengths[ids].cumsum()

    def owners(self) -> np.ndarray:
        """Return the row index of each link."""
        return ragged.owners(np.diff(self.link_bounds))

    def held_pairs(
        self, link_mask=slice(None)
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct (id pair, row) in `link_mask`, sorted, with its link count."""
        keys = (self.pairs * len(self.rows) + self.owners())[link_mask]
        keys, link_counts = np.unique(keys, return_counts=True)
        return *np.divmod(keys, len(self.rows)), link_counts

    def groups(self, id_strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each row's group count and its groups serialized as a string."""
        group_ends = np.flatnonzero(self.links.closes)
        a_sizes, b_sizes = (
            np.diff(side[group_ends], prepend=-1) for side in self.links[:2]
        )
        sizes = np.column_stack([a_sizes, b_sizes]).ravel()
        sides = np.tile([False, True], len(group_ends))
        is_b = np.repeat(sides, sizes)
        row_offsets = self.a_bounds + self.b_bounds
        codes = np.empty(len(is_b), np.int64)
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = (
            self.a_ids,
            self.b_ids,
        )
        codes *= len(_SEPARATORS)
        codes[sizes.cumsum() - 1] += 1 + sides
        codes[row_offsets[1:][np.diff(row_offsets) > 0] - 1] += 1
        text, byte_offsets = ragged.flatten_strings(id_strings.take(codes))
        counts = np.diff(np.searchsorted(group_ends, self.link_bounds))
        return counts, ragged.to_binary_array(text, byte_offsets[row_offsets]).view(
            pa.string()
        )


def _format_ids(vocab_size: int) -> pa.Array:
    """Build a lookup table of every id as a decimal string, once with each separator."""
    id_strings = pa.array(np.repeat(np.arange(vocab_size), len(_SEPARATORS))).cast(
        pa.string()
    )
    return pc.binary_join_element_wise(
        id_strings, pa.array(_SEPARATORS * vocab_size), ""
    )


class TokenAlignment:
    """Alignment of the tokens that vocabularies `a` and `b` produce for each space-prefixed text.

    Two tokens are linked if their byte ranges overlap, and token boundaries shared by both sides
    split a text into groups. Texts are not truncated, and special tokens are treated as plain text.
    A text has no tokens if it is null or empty, or if either tokenizer alters any of its bytes.

    Every row is a document, including duplicates and rows with a null id, and the input may be
    empty. Only the id and text columns are read. `steps_per_partition` does not affect the results.
    """

    def __init__(
        self,
        documents: DataFrame,
        a: Vocabulary,
        b: Vocabulary,
        id_col: str = "doc_id",
        text_col: str = "text",
        *,
        steps_per_partition: int = STEPS_PER_PARTITION,
    ):
        def make_kernel() -> Callable[[pa.Array], pa.Array]:
            encoder = MultiVocabularyEncoder([a, b])
            return lambda texts: pa.StructArray.from_arrays(
                encoder.encode(texts), ["a", "b"]
            )

        text = sanitize_text(text_col)
        prefixed_text = concat(when(text != "", " ").otherwise(""), text)
        texts_df = documents.select(
            col(id_col).alias("doc_id"), prefixed_text.alias("text")
        )
        encoded_df = with_struct_fields(
            texts_df, map_slices(col("text"), make_kernel, _ENCODED_TYPE)
        ).drop("text")
        self._tokens = stored(
            encoded_df.withColumn("row", monotonically_increasing_id())
        )
        self._sides = [(vocab.lengths(), vocab.id_type) for vocab in (a, b)]
        self._steps = steps_per_partition
        self._id_field = f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}"

    def links(self) -> DataFrame:
        """Return one row per link: `doc_id`, `group`, `a_position`, `b_position`, `a_id`, `b_id`.

        `start` and `end` give the overlapping byte range, measured from the leading space. All
        indices are zero-based.
        """

        def build_link_columns(batch: _AlignedBatch) -> dict:
            (a, b, is_group_end), row = batch.links, batch.owners()
            ends = np.append(0, np.minimum(batch.a_ends[a], batch.b_ends[b]))
            first_link = batch.link_bounds[row]
            group_index = ragged.offsets_from_lengths(is_group_end)
            return {
                "doc_id": batch.rows["doc_id"].take(row),
                "group": group_index[:-1] - group_index[first_link],
                "a_position": a - batch.a_bounds[row],
                "b_position": b - batch.b_bounds[row],
                "a_id": batch.a_ids[a],
                "b_id": batch.b_ids[b],
                "start": ends[:-1] - ends[first_link],
                "end": ends[1:] - ends[first_link],
            }

        numeric_fields = _bigint_schema(
            "group", "a_position", "b_position", "a_id", "b_id", "start", "end"
        )
        return self._aligned(
            self._tokens,
            lambda: build_link_columns,
            f"{self._id_field}, {numeric_fields}",
        )

    def pair_counts(self) -> DataFrame:
        """Return each linked (`a_id`, `b_id`) pair with its document frequency in `documents`.

        `is_best` flags the pairs with the highest count for their `a_id`, including ties.
        """
        return self._pairs.select("a_id", "b_id", "documents", "is_best")

    def summaries(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return one row per document. A document without tokens gets zeros and an empty string.

        - `doc_id`, the token counts `n_a` and `n_b`, `n_groups` and `n_links`;
        - `n_best`, the number of links whose pair `is_best`;
        - `count_sum`, the sum of the pair counts over its links;
        - `groups`, all ids in order, as in "a1,a2|b1;a3|b2,b3".
        """
        is_frequent = self._commonest(max_broadcast_pairs)
        frequent_df = (
            self._pairs if is_frequent is None else self._pairs.where(is_frequent)
        )
        table = frequent_df.select(
            "pair", "documents", col("is_best").cast("long")
        ).toArrow()
        pairs_broadcast = frequent_df.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in table]
        )
        vocab_size = max(len(lengths) for lengths, _ in self._sides)

        def make_summary_kernel() -> Callable[[_AlignedBatch], dict]:
            index = pd.Index(pairs_broadcast.value[0])
            id_strings = _format_ids(vocab_size)
            counts, is_best = (
                np.append(values, 0) for values in pairs_broadcast.value[1:]
            )

            def summarize_batch(batch: _AlignedBatch) -> dict:
                positions, (n_groups, groups) = index.get_indexer(
                    batch.pairs
                ), batch.groups(id_strings)
                link_metrics = {
                    "n_best": is_best[positions],
                    "count_sum": counts[positions],
                }
                return {
                    "doc_id": batch.rows["doc_id"],
                    "n_a": np.diff(batch.a_bounds),
                    "n_b": np.diff(batch.b_bounds),
                    "n_groups": n_groups,
                    "n_links": np.diff(batch.link_bounds),
                    **{
                        n: ragged.segment_sums(v, batch.link_bounds) + batch.rows[n]
                        for n, v in link_metrics.items()
                    },
                    "groups": groups,
                }

            return summarize_batch

        def make_rare_pair_kernel() -> Callable[[_AlignedBatch], dict]:
            index = pd.Index(pairs_broadcast.value[0])
            column_names = ("pair", "row", "links")

            def find_rare_pairs(batch: _AlignedBatch) -> dict:
                pair, row, link_counts = batch.held_pairs(
                    index.get_indexer(batch.pairs) < 0
                )
                return dict(
                    zip(
                        column_names,
                        (pair, batch.rows["row"].take(row), link_counts),
                        strict=True,
                    )
                )

            return find_rare_pairs

        if is_frequent is None:
            tokens_df = self._tokens.withColumns(
                {"n_best": lit(0), "count_sum": lit(0)}
            )
        else:
            rare_df = self._aligned(
                self._tokens,
                make_rare_pair_kernel,
                _bigint_schema("pair", "row", "links"),
            )
            joined_df = rare_df.join(self._pairs.where(~is_frequent), "pair")
            link_count = col("links")
            rare_totals_df = joined_df.groupBy("row").agg(
                F.sum(when(col("is_best"), link_count)).alias("n_best"),
                F.sum(link_count * col("documents")).alias("count_sum"),
            )
            tokens_df = self._tokens.join(rare_totals_df, "row", "left").fillna(
                0, ["n_best", "count_sum"]
            )
        numeric_fields = _bigint_schema(
            "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
        )
        return self._aligned(
            tokens_df,
            make_summary_kernel,
            f"{self._id_field}, {numeric_fields}, groups string",
        )

    def _aligned(
        self, tokens_df: DataFrame, make_kernel: Callable, schema: str
    ) -> DataFrame:
        """Align size-limited slices and map them to columns with a kernel created once per task."""
        sides, steps = self._sides, self._steps

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            kernel = make_kernel()
            for batch in batches:
                for chunk in iter_slices(batch["a"], _SLICE_BYTES):
                    rows = batch.slice(chunk.offset - batch["a"].offset, len(chunk))
                    yield pa.record_batch(kernel(_AlignedBatch(rows, *sides, steps)))

        return tokens_df.mapInArrow(align_batches, schema)

    @cached_property
    def _pairs(self) -> DataFrame:
        def count_pairs(batch: _AlignedBatch) -> dict:
            pairs, doc_counts = np.unique(batch.held_pairs()[0], return_counts=True)
            return {"pair": pairs, "documents": doc_counts}

        pair = col("pair")
        b_vocab_size = lit(len(self._sides[1][0]))
        partial_counts_df = self._aligned(
            self._tokens, lambda: count_pairs, _bigint_schema("pair", "documents")
        )
        counts_df = stored(
            partial_counts_df.groupBy(pair).agg(F.sum("documents").alias("documents"))
        )
        counts_df = counts_df.withColumns(
            {
                "a_id": call_function("div", pair, b_vocab_size),
                "b_id": pair % b_vocab_size,
            }
        )
        # Safe to broadcast: the row count is bounded by the vocabulary size.
        max_counts_df = broadcast(
            counts_df.groupBy("a_id").agg(F.max("documents").alias("highest"))
        )
        return counts_df.join(max_counts_df, "a_id").withColumn(
            "is_best", expr("documents = highest")
        )

    def _commonest(self, limit: int) -> Column | None:
        """Return a filter for at most `limit` of the most frequent pairs, or None if all fit."""
        log2_bucket = floor(log2("documents"))
        for bucket, n_pairs in sorted(
            self._pairs.groupBy(log2_bucket).count().collect(), reverse=True
        ):
            if (limit := limit - n_pairs) < 0:
                return log2_bucket > bucket
        return None


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"`{name}` bigint" for name in names)
