"""Near-duplicate detection for embeddings, using cosine similarity and connected components per label.

1. Identical vectors within a label are deduplicated to one node, so exact duplicates add no work.
2. Each label's nodes are hashed into cells (LSH buckets), for as many rounds as the recall requires.
   Larger groups get finer cells, so the cost grows only slightly faster than the table.
3. Large cells are split into blocks of bounded size, and each pair of blocks forms one tile.
4. Each tile counts collisions and verifies the candidate pairs that did not share a cell in an
   earlier round. It returns a link count and a local root per node, so pairs never become rows.
"""

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)

from gridwear.llm import ragged
from gridwear.llm.collisions import CollisionTest, Dealing, rescale_vectors
from gridwear.llm.components import find_component_roots, connected_components
from gridwear.llm.tables import stored
from gridwear.operators.joins import join_lookup, salted_join

BLOCK_ROWS = 4096

_MIN_BLOCK_ROWS = 256
_GROUP_KEYS = ["label", "width"]
_CELL_KEYS = [*_GROUP_KEYS, "round", "cell"]


def _links(
    test: CollisionTest, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and the adjacency matrix of the links it owns."""
    block_ids = tile["block"].to_numpy()
    round_idx = tile["round"][0].as_py()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    if len(tile) < 2 or not (len(left) and len(right)):
        return left, right, np.zeros((len(left), len(right)), bool)
    vectors = rescale_vectors(
        ragged.list_array_to_matrix(tile["vector"], tile["width"][0].as_py())
    )
    candidate_mask = test.candidates(vectors[left], vectors[right])
    if left[0] == right[0]:
        candidate_mask = np.triu(candidate_mask, 1)
    for cell_ids in ragged.list_array_to_matrix(tile["cells"], round_idx + 1).T[
        :round_idx
    ]:
        rows = np.flatnonzero(candidate_mask.any(axis=1))
        candidate_mask[rows] &= cell_ids[left[rows], None] != cell_ids[right]
    return left, right, test.links(vectors[left], vectors[right], candidate_mask)


def _summarise_tile(test: CollisionTest, tile: pa.Table) -> pa.Table:
    """Return each linked node's local root and the number of vectors it links to within the tile."""
    left, right, linked = _links(test, tile)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros_like(copies)
    roots = np.arange(len(tile))
    for start in range(0, len(left), _MIN_BLOCK_ROWS):
        rows, columns = np.nonzero(linked[start : start + _MIN_BLOCK_ROWS])
        endpoints = left[start + rows], right[columns]
        for src, dst in (endpoints, endpoints[::-1]):
            np.add.at(link_counts, src, copies[dst])
        roots = find_component_roots(
            len(tile), roots[endpoints[0]], roots[endpoints[1]]
        )[roots]
    linked_rows = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes[linked_rows],
            "root": nodes[roots[linked_rows]],
            "near": link_counts[linked_rows],
        }
    )


class EmbeddingDuplicates:
    """Links vectors with the same label whose float64 cosine similarity is at least `threshold`.

    A pair exactly at the threshold is found with probability `recall` regardless of table size, and
    more similar pairs with higher probability. Every link is verified, and no caps are applied. If
    `label_col` is None, all vectors are compared. Other columns are not read.

    A row is never linked if its integer id or label is null, or if its vector is null, empty, all
    zeros, or contains a null or non-finite value. Vectors of different dimensions are never linked.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        label_col: str | None = "label",
        *,
        threshold: float = 0.93,
        recall: float = 0.9999,
        projections: int = 32,
        block_rows: int = BLOCK_ROWS,
        seed: int = 0,
    ):
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must be in (0, 1], and the recall in (0, 1)"
            )
        # Split the false negative budget evenly between LSH bucketing and collision counting.
        self._recall = (1 + recall) / 2
        self._block_rows = block_rows
        self.test = CollisionTest.for_recall(threshold, self._recall, projections, seed)
        rows = embeddings.select(
            col(id_col).cast("long").alias("id"),
            (col(label_col) if label_col else lit(0)).alias("label"),
            F.size(vector_col).alias("width"),
            col(vector_col).alias("vector"),
        )
        is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
        is_valid_vector = is_finite & exists("vector", lambda value: value != 0)
        is_valid_row = isnotnull("id") & isnotnull("label") & is_valid_vector
        hashes = (
            xxhash64(lit(name), *_GROUP_KEYS, "vector").alias(name)
            for name in ("high", "low")
        )
        rows = rows.withColumn("digest", when(is_valid_row, struct(*hashes)))
        self._members = stored(rows.select("id", "digest"))
        nodes = (
            rows.filter(is_valid_row)
            .groupBy("digest", *_GROUP_KEYS)
            .agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
        )
        self._nodes = stored(nodes.withColumn("node", monotonically_increasing_id()))

    def components(self) -> DataFrame:
        """Return one row per input row, including duplicates. An empty input gives an empty output.

        - `vec_id`;
        - `n_links`: the number of other rows directly linked to this row;
        - `component_id`: the smallest id in the row's connected component, including its own;
        - `kept`: whether `component_id` is the row's own id. Always true for a null id.
        """
        summarise = partial(_summarise_tile, self.test)
        schema = "node long, root long, near long"
        tile_summaries = stored(
            self._tiles().applyInArrow(lambda tile: summarise(tile), schema)
        )
        components = connected_components(tile_summaries.select("node", "root"))
        link_counts = (
            tile_summaries.groupBy("node")
            .agg(F.sum("near").alias("near"))
            .join(components, "node")
        )
        nodes = self._nodes.join(link_counts, "node", "left").select(
            "digest",
            "id",
            nvl("component", "node").alias("component"),
            (col("copies") - 1 + nvl("near", lit(0))).alias("n_links"),
        )
        nodes = stored(nodes.filter("n_links > 0"))
        min_ids = nodes.groupBy("component").agg(F.min("id").alias("first"))
        linked_nodes = salted_join(nodes.drop("id"), min_ids, ["component"], "inner")
        component_id = nvl("first", "id")
        return salted_join(self._members, linked_nodes, ["digest"]).select(
            col("id").alias("vec_id"),
            nvl("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )

    def _cells(self) -> Column:
        """Return a column with each node's cell in each round, based on the `size` of its group."""
        test = self.test
        recall = self._recall
        block_rows = self._block_rows

        @arrow_udf("array<int>")
        def assign_cells(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            get_scheme = cache(
                lambda num_nodes: Dealing.cheapest(
                    num_nodes / block_rows, test.threshold, recall
                )
            )
            for vectors, widths, sizes in batches:
                cells = np.empty(len(vectors), object)
                shapes = np.column_stack([widths, sizes])
                unique_shapes, shape_ids = np.unique(
                    shapes, axis=0, return_inverse=True
                )
                for shape_id, (width, size) in enumerate(unique_shapes.tolist()):
                    rows = np.flatnonzero(shape_ids == shape_id)
                    matrix = rescale_vectors(
                        ragged.list_array_to_matrix(vectors.take(rows), width)
                    )
                    cells[rows] = np.fromiter(
                        get_scheme(size).cells(matrix, test.seed), object
                    )
                yield pa.array(cells, pa.list_(pa.int32()))

        return assign_cells("vector", "width", "size")

    def _tiles(self) -> GroupedData:
        spark = self._nodes.sparkSession
        size = col("size")
        groups = self._nodes.groupBy(*_GROUP_KEYS).agg(count("*").alias("size"))
        groups = stored(groups.filter(size > 1))
        bucketed = join_lookup(self._nodes, groups, _GROUP_KEYS, "inner").withColumn(
            "cells", self._cells()
        )
        bucketed = bucketed.select(
            "*", posexplode_outer("cells").alias("round", "cell")
        )

        # Reduce the block size below the maximum if needed to give each core a few tiles.
        num_cores = spark.sparkContext.defaultParallelism
        (num_pairs,) = groups.agg(F.sum(F.pow(size, 2) / 2)).first()
        block_size = min(
            max(math.sqrt((num_pairs or 0) / (4 * num_cores)), _MIN_BLOCK_ROWS),
            self._block_rows,
        )
        block_counts = bucketed.groupBy(*_CELL_KEYS).agg(
            ceil(count("*") / block_size).alias("blocks")
        )
        num_blocks = nvl("blocks", lit(1))
        replicated = (
            join_lookup(bucketed, stored(block_counts.filter("blocks > 1")), _CELL_KEYS)
            .withColumn("block", pmod("digest.low", num_blocks))
            .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        )
        tiles = replicated.select(
            *_CELL_KEYS,
            least("block", "partner").alias("left"),
            greatest("block", "partner").alias("right"),
            F.slice("cells", 1, col("round") + 1).alias("cells"),
            *("block", "node", "copies", "vector"),
        )
        # Tiles are CPU-heavy for their size, so set the partition count to prevent AQE coalescing.
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")), num_cores
        )
        return tiles.repartition(num_partitions, *_CELL_KEYS, "left", "right").groupBy(
            *_CELL_KEYS, "left", "right"
        )
