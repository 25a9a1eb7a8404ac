"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is stored with its nearest pivots. Vectors are partitioned into bounded-size shards by
their first pivot, and a skewed pivot is split across as many shards as needed. Queries are routed
to the shards of their nearest pivots in bounded-size blocks. Within a shard, pivot inverted files
rank the vectors by footrule distance, and the top candidates are reranked exactly.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from gridwear.llm import ragged
from gridwear.llm.batches import SLICE_SIZE, map_slices
from gridwear.llm.columns import nested_lit
from gridwear.llm.permutations import PivotSpace
from gridwear.llm.tables import bounded_sample, stored
from gridwear.operators.joins import join_lookup

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 16_384
MIN_PIVOTS = 2048
CALIBRATION_ROWS = 10_000

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one finite, non-zero vector per non-null id."""
    vectors_df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return (
        vectors_df.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))
    )


def choose_pivot_count(num_rows: int) -> int:
    """Choose a pivot count so that ranking pivots and searching a cell both scale as sqrt(rows)."""
    return max(MIN_PIVOTS, 4 * math.isqrt(num_rows))


def _to_double_matrix(list_array: pa.Array, space: PivotSpace) -> np.ndarray:
    return ragged.list_array_to_matrix(list_array, space.pivots.shape[1]).astype(
        np.float64
    )


@dataclass(frozen=True)
class PermutationIndex:
    """A set of pivots and the vectors indexed by them, materialised in shared storage.

    `cell_sizes` holds the number of vectors per first pivot.
    """

    space: PivotSpace
    entries: DataFrame
    cell_sizes: np.ndarray
    shard_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        *,
        pivots: int | None = None,
        sample_size: int = 120_000,
        neighbours: int = 20,
        recall: float = 0.97,
        shard_rows: int = SHARD_ROWS,
    ) -> "PermutationIndex":
        """Index every valid vector by its integer id. Other columns are not read.

        Up to `sample_size` vectors are sampled to select pivots and calibrate the search to the
        target `recall` over a query's true top `neighbours`. The number of `pivots` scales with
        the row count unless specified, and is capped at half the sample size.

        Rows with a null id are skipped, as are vectors that are null, empty or all zero, contain a
        null or non-finite value, or differ from the most common dimension. Duplicate ids keep the
        smallest vector. Empty input produces an index that returns no results.
        """
        valid_df = stored(_select_valid_vectors(vectors, id_col, vector_col))
        dim_counts_df = valid_df.groupBy(F.size("vector").alias("width")).count()
        dim, num_rows = dim_counts_df.orderBy(desc("count"), "width").first() or (1, 0)
        valid_df = valid_df.filter(F.size("vector") == dim)
        pivots = choose_pivot_count(num_rows) if pivots is None else pivots
        num_samples = min(sample_size, pivots + max(pivots, CALIBRATION_ROWS))
        sampled_vectors = bounded_sample(valid_df, num_samples, "id").toArrow()[
            "vector"
        ]
        sample = (
            ragged.list_array_to_matrix(sampled_vectors, dim)
            if len(sampled_vectors)
            else np.ones((1, dim))
        )
        space = PivotSpace.fit(sample.astype(np.float64), pivots, neighbours, recall)

        def find_nearest_pivots(batch: pa.Array) -> pa.Array:
            return ragged.matrix_to_list_array(
                space.nearest(_to_double_matrix(batch, space))
            )

        nearest_pivots = map_slices(
            col("vector"), lambda: find_nearest_pivots, pa.list_(pa.int32())
        )
        entries_df = stored(valid_df.withColumn("nearest", nearest_pivots))
        cell_sizes = np.zeros(len(space.pivots), np.int64)
        for cell, size in entries_df.groupBy(col("nearest")[0]).count().collect():
            cell_sizes[cell] = size
        return cls(space, entries_df, cell_sizes, shard_rows)

    def search(
        self,
        queries: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        *,
        neighbours: int = 20,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return approximate nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

        The score is the double-precision inner product of the original vectors, and ties go to the
        smaller id. A query never matches its own id, and returns fewer than `neighbours` rows only
        if the index has too few vectors. Queries that would be invalid for indexing return no rows.
        """
        space = self.space

        def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
            chunks = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            if len(shard):
                shard = shard.sort_by("id")
                matches = space.search_shard(
                    shard["id"].to_numpy(),
                    _to_double_matrix(shard["vector"], space),
                    ragged.list_array_to_matrix(
                        shard["nearest"], len(shard["nearest"][0])
                    ),
                    block["id"].to_numpy(),
                    _to_double_matrix(block["vector"], space),
                    neighbours,
                )
                chunks += [
                    (np.full(len(ids), query_id), ids, scores)
                    for query_id, ids, scores in matches
                ]
            return pa.table(
                list(map(np.concatenate, zip(*chunks))), ["query_id", "vec_id", "score"]
            )

        routed_df = self._routed(
            _select_valid_vectors(queries, id_col, vector_col), neighbours
        )
        num_blocks = ceil(count("*") / queries_per_block).alias("blocks")
        block_counts_df = stored(routed_df.groupBy("shard").agg(num_blocks))
        cogroup_inputs = (
            (self._sharded(), explode(sequence(lit(0), col("blocks") - 1))),
            (routed_df, pmod(xxhash64("id"), "blocks")),
        )
        grouped_vectors, grouped_queries = (
            join_lookup(df, block_counts_df, ["shard"], "inner")
            .withColumn("block", block_id)
            .groupBy("shard", "block")
            for df, block_id in cogroup_inputs
        )
        matches_df = grouped_vectors.cogroup(grouped_queries).applyInArrow(
            search_block, _RESULT_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return matches_df.select("query_id", rank, "vec_id", "score").filter(
            col("rank") <= neighbours
        )

    def measure_recall(
        self, queries: DataFrame, *columns: str, neighbours: int = 20
    ) -> float:
        """Return the fraction of true neighbours that `search` finds, or 1 if there are none.

        The ground truth is computed by scoring each query against every vector.
        """
        exhaustive_index = replace(self, space=PivotSpace(self.space.pivots))
        exact_df, approx_df = (
            index.search(queries, *columns, neighbours=neighbours)
            for index in (exhaustive_index, self)
        )
        joined_df = exact_df.select("query_id", "vec_id").join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        recall = joined_df.agg(avg(col("rank").isNotNull().cast("double"))).first()[0]
        return 1.0 if recall is None else recall

    def _sharded(self) -> DataFrame:
        """Assign shards by laying out cells contiguously and hashing each id within its cell."""
        cell = col("nearest")[0]
        cell_start = nested_lit(
            ragged.offsets_from_lengths(self.cell_sizes).tolist(), "array<long>"
        )[cell]
        cell_size = nested_lit(self.cell_sizes.tolist(), "array<long>")[cell]
        position = cell_start + pmod(xxhash64("id"), cell_size)
        return self.entries.withColumn("shard", floor(position / self.shard_rows))

    def _routed(self, queries: DataFrame, neighbours: int) -> DataFrame:
        """Return one row per query and shard to search."""
        space, cell_sizes = self.space, self.cell_sizes
        offsets = ragged.offsets_from_lengths(cell_sizes)
        first_shard = offsets[:-1] // self.shard_rows
        shard_count = np.where(
            cell_sizes > 0, (offsets[1:] - 1) // self.shard_rows - first_shard + 1, 0
        )
        # Probing this many cells yields enough vectors even if they include every empty cell.
        max_probes = min(
            max(space.probes, int((cell_sizes == 0).sum()) + neighbours + 1),
            len(cell_sizes),
        )

        def select_shards(cells: np.ndarray) -> np.ndarray:
            min_cells = (
                np.searchsorted(np.cumsum(cell_sizes[cells]), neighbours + 1) + 1
            )
            cells = cells[: max(space.probes, min_cells)]
            return np.unique(
                ragged.concat_ranges(first_shard[cells], shard_count[cells])
            )

        def route_queries(batch: pa.Array) -> pa.Array:
            nearest_cells = space.nearest(_to_double_matrix(batch, space), max_probes)
            return pa.array(
                [select_shards(cells) for cells in nearest_cells], pa.list_(pa.int64())
            )

        dim = space.pivots.shape[1]
        valid_df = queries.filter(F.size("vector") == dim)
        slice_size = SLICE_SIZE * dim // max(dim, max_probes)
        shard_ids = map_slices(
            col("vector"), lambda: route_queries, pa.list_(pa.int64()), slice_size
        )
        routed_df = stored(valid_df.withColumn("shards", shard_ids))
        return routed_df.select("id", "vector", explode("shards").alias("shard"))
