"""A self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Documents with identical n-gram sets are deduplicated into one node, so copies add no work.
2. Nodes are shuffled by the hash of each band. A bucket with multiple nodes is identified by its
   smallest node (the anchor), and all buckets with the same anchor form one work unit.
   Near-duplicates share most of their buckets, so a text is shuffled to a few units rather than
   to every bucket.
3. A large unit is partitioned into blocks of bounded weight, and each pair of blocks is one tile.
4. A tile uses the full n-gram sets to verify the pairs whose first shared bucket is in its unit.
   Each candidate pair is therefore verified exactly once, without being materialized as a row.

Computing classes and link counts takes less work: the nodes near the centre of a large unit form a
clique, whose links can be counted without verification. Clique blocks are compared with the blocks
of the remaining nodes, but not with each other.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridwear.llm import minhash, ragged
from gridwear.llm.batches import map_slices
from gridwear.llm.cliques import find_cliques
from gridwear.llm.columns import (
    document_key,
    let,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from gridwear.llm.components import find_component_roots, connected_components
from gridwear.llm.tables import bloom_filter_by_key, stored, filter_duplicate_keys
from gridwear.operators.joins import salted_join

# A node's weight is its n-gram count plus NODE_WEIGHT, which also limits the nodes per block.
BLOCK_WEIGHT = 400_000
NODE_WEIGHT = 500
# For units with fewer blocks, clique detection would cost as much as verifying the tiles.
CLIQUE_BLOCKS = 4

_NO_CLIQUE = -1
_SLICE_BYTES = 1 << 19


def _links(
    words_per_gram: int, threshold: float, tile: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the two row indices and the similarity of each link assigned to this tile."""
    unit, left_block, right_block = (
        tile[name][0].as_py() for name in ("unit", "left", "right")
    )
    block = tile["block"].to_numpy()
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)
    anchors = ragged.list_array_to_matrix(tile["anchors"], len(tile["anchors"][0]))
    same_bucket = (anchors[left, None] == anchors[right]) & (
        anchors[right] != _NO_CLIQUE
    )
    is_candidate = same_bucket.any(axis=2) & (
        anchors[left[:, None], same_bucket.argmax(axis=2)] == unit
    )
    clique = tile["clique"].fill_null(_NO_CLIQUE).to_numpy()
    is_candidate &= (clique[left, None] != clique[right]) | (
        clique[right] == _NO_CLIQUE
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if left_block == right_block else is_candidate
    )

    ngrams, offsets = minhash.ngram_sets(tile["text"].combine_chunks(), words_per_gram)
    overlap = minhash.intersection_sizes(ngrams, offsets, left, right)[rows, columns]
    left_rows = left[rows]
    right_rows = right[columns]
    sizes = np.diff(offsets)
    similarity = overlap / (sizes[left_rows] + sizes[right_rows] - overlap)
    is_similar = similarity >= threshold
    return left_rows[is_similar], right_rows[is_similar], similarity[is_similar]


def _assign_block(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("node"), num_blocks)


class JaccardJoin:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Texts are split on whitespace and lowercased. A text with fewer than `words_per_gram` words is
    a single n-gram, and long texts are not truncated. Null, empty and blank texts never match.

    The LSH bands and rows are chosen so that a pair exactly at the threshold is found with
    probability `recall`, using at most `max_hashes` hashes; recall is higher for more similar
    pairs. Every link is verified, and bucket sizes are not capped. Only the id and text columns
    are read.
    """

    def __init__(
        self,
        documents: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        *,
        words_per_gram: int = 5,
        threshold: float = 0.8,
        recall: float = 0.9999,
        max_hashes: int = 192,
        block_weight: int = BLOCK_WEIGHT,
    ):
        self.banding = minhash.Banding.for_recall(threshold, recall, max_hashes)
        self._links = partial(_links, words_per_gram, threshold)
        self._find_cliques = lambda texts: find_cliques(
            texts, words_per_gram, threshold
        )
        self._block_weight = block_weight
        self._texts = documents.select(
            document_key(id_col, text_col).alias("doc"),
            sanitize_text(text_col).alias("text"),
        )
        kernel = partial(minhash.compute_sketches, words_per_gram, self.banding)
        sketch = map_slices(
            col("text"), lambda: kernel, minhash.SKETCH_TYPE, _SLICE_BYTES
        )
        self._sketches = stored(with_struct_fields(self._texts, sketch).drop("text"))
        by_ngram_set = self._sketches.filter("size > 0").groupBy(
            "digest", "size", "buckets"
        )
        nodes = by_ngram_set.agg(F.min("doc").alias("doc"), count("*").alias("copies"))
        self._nodes = stored(nodes.withColumn("node", monotonically_increasing_id()))

    def classes(self) -> DataFrame:
        """Return the near-duplicate class of each input row. Empty input gives an empty result.

        - `doc_id`;
        - `class_id`: the smallest id in the document's connected component;
        - `n_links`: the number of other rows it is linked to, including duplicate rows;
        - `representative_id`: the smallest id with an identical n-gram set, as used by `pairs`.

        A null id is treated like any other id and sorts last.
        """
        return self._classified().select(
            col("doc.id").alias("doc_id"),
            col("first.id").alias("class_id"),
            "n_links",
            col("representative.id").alias("representative_id"),
        )

    def pairs(self) -> DataFrame:
        """Return `left_id` < `right_id` and `similarity` for each link between representatives."""
        find_links = self._links

        def list_pairs(tile: pa.Table) -> pa.Table:
            left_rows, right_rows, similarity = find_links(tile)
            ids = tile["id"]
            return pa.table(
                {
                    "a": ids.take(left_rows),
                    "b": ids.take(right_rows),
                    "similarity": similarity,
                }
            )

        id_type = self._texts.schema["doc"].dataType["id"].dataType
        schema = (
            StructType().add("a", id_type).add("b", id_type).add("similarity", "double")
        )
        sorted_ids = array_sort(array("a", "b"))
        members = self._unit_members().withColumn("clique", lit(None).cast("long"))
        pairs_df = self._tiles(members).applyInArrow(list_pairs, schema)
        return pairs_df.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        )

    def first_documents(self) -> DataFrame:
        """Return the `document_key` of the first document in each class, as the column `doc`."""
        return self._classified().filter("doc = first").select("doc").distinct()

    def _unit_members(self) -> DataFrame:
        """Return one row per node and work unit, with the node's anchor for every band."""
        banded = self._nodes.select(
            "node", posexplode("buckets").alias("band", "bucket")
        )
        collisions = filter_duplicate_keys(
            banded, "bucket", F.min("node").alias("anchor")
        )
        anchor_by_band = map_from_entries(collect_list(struct("band", "anchor")))
        bands = sequence(lit(0), lit(self.banding.bands - 1))
        anchors = let(
            anchor_by_band, lambda lookup: transform(bands, lambda band: lookup[band])
        )
        anchors = transform(anchors, lambda anchor: nvl(anchor, lit(_NO_CLIQUE)))
        candidates = collisions.groupBy("node").agg(anchors.alias("anchors"))
        enriched = candidates.join(
            self._nodes.select("node", "doc", "size", "copies"), "node"
        )
        units = array_distinct(array_remove("anchors", _NO_CLIQUE))
        return stored(enriched.withColumn("unit", explode(units)))

    def _blocks_needed(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by members matching `condition`."""
        weight = F.sum(when(condition, col("size") + NODE_WEIGHT).otherwise(0))
        return least(ceil(weight / self._block_weight), count_if(condition))

    def _with_texts(self, members: DataFrame) -> DataFrame:
        texts = bloom_filter_by_key(self._texts, members, "doc").dropDuplicates(["doc"])
        return members.join(texts, "doc")

    def _cliques(self, members: DataFrame) -> DataFrame:
        """Return `node`, `clique` and `copies` for nodes near the centre of their largest unit."""
        units = members.groupBy("unit").agg(
            self._blocks_needed(lit(True)).alias("blocks")
        )
        large_units = stored(units.filter(col("blocks") >= CLIQUE_BLOCKS))
        if large_units.isEmpty():
            return members.select("node", col("unit").alias("clique"), "copies").limit(
                0
            )
        largest_unit = F.min(
            struct((-col("blocks")).alias("order"), "unit", "blocks")
        ).alias("home")
        candidates = salted_join(members, large_units, ["unit"], "inner")
        assignments = candidates.groupBy("node", "doc", "copies").agg(largest_unit)
        assignments = stored(
            assignments.select("*", col("home.unit").alias("clique"), "home.blocks")
        )
        partitioned = self._with_texts(assignments).withColumn(
            "block", _assign_block("blocks")
        )
        return self._find_cliques(stored(partitioned.drop("doc", "home")))

    def _placed(self, members: DataFrame) -> DataFrame:
        """Return one row per member and tile. A unit's largest clique occupies its last blocks."""
        clique_sizes = members.dropna(subset="clique").groupBy("unit", "clique").count()
        largest_cliques = stored(
            clique_sizes.groupBy("unit").agg(max_by("clique", "count").alias("largest"))
        )
        in_clique = nvl(col("clique") == col("largest"), lit(False))
        members = salted_join(members, largest_cliques, ["unit"])
        units = members.groupBy("unit").agg(
            self._blocks_needed(~in_clique).alias("outer"),
            self._blocks_needed(in_clique).alias("inner"),
        )
        outer, inner = col("outer"), col("inner")
        block = when(in_clique, outer + _assign_block(inner)).otherwise(
            _assign_block(outer)
        )
        with_counts = salted_join(
            members, stored(units.filter(outer > 0)), ["unit"], "inner"
        )
        partner_blocks = sequence(
            lit(0), when(in_clique, outer).otherwise(outer + inner) - 1
        )
        partitioned = self._with_texts(with_counts).withColumn("block", block)
        return partitioned.withColumn("partner", explode(partner_blocks))

    def _tiles(self, members: DataFrame) -> GroupedData:
        tiles = self._placed(members).select(
            "unit",
            least("block", "partner").alias("left"),
            greatest("block", "partner").alias("right"),
            *("block", "node", "doc.id", "copies", "clique", "anchors", "text"),
        )
        return tiles.groupBy("unit", "left", "right")

    def _linked_nodes(self) -> DataFrame:
        """Return each linked node's local root and linked document count, per tile or clique."""
        find_links = self._links

        def summarize_tile(tile: pa.Table) -> pa.Table:
            left_rows, right_rows, _ = find_links(tile)
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            src = np.r_[left_rows, right_rows]
            dst = np.r_[right_rows, left_rows]
            counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
            roots = nodes[find_component_roots(len(nodes), left_rows, right_rows)]
            is_linked = counts > 0
            return pa.table(
                {
                    "node": nodes[is_linked],
                    "root": roots[is_linked],
                    "near": counts[is_linked],
                }
            )

        members = self._unit_members()
        cliques = self._cliques(members)
        clique_totals = cliques.groupBy("clique").agg(
            F.min("node").alias("root"), F.sum("copies").alias("documents")
        )
        clique_links = salted_join(
            cliques, stored(clique_totals), ["clique"], "inner"
        ).select("node", "root", (col("documents") - col("copies")).alias("near"))
        tiles = self._tiles(members.join(cliques.drop("copies"), "node", "left"))
        tile_links = tiles.applyInArrow(
            summarize_tile, "node long, root long, near long"
        )
        return stored(tile_links.union(clique_links))

    def _classified(self) -> DataFrame:
        linked_nodes = self._linked_nodes()
        components = connected_components(linked_nodes.select("node", "root"))
        link_counts = (
            linked_nodes.groupBy("node")
            .agg(F.sum("near").alias("near"))
            .join(components, "node")
        )
        nodes = self._nodes.join(link_counts, "node", "left").select(
            "digest",
            col("doc").alias("representative"),
            nvl("component", "node").alias("component"),
            (col("copies") - 1 + nvl("near", lit(0))).alias("n_links"),
        )
        nodes = stored(nodes.filter("n_links > 0"))
        first_docs = stored(
            nodes.groupBy("component").agg(F.min("representative").alias("first"))
        )
        node_classes = salted_join(nodes, first_docs, ["component"], "inner")
        return salted_join(
            self._sketches.select("doc", "digest"), node_classes, ["digest"]
        ).select(
            "doc",
            nvl("first", "doc").alias("first"),
            nvl("n_links", lit(0)).alias("n_links"),
            nvl("representative", "doc").alias("representative"),
        )


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate class found by `JaccardJoin`.

    All columns are preserved. Texts without words are kept, and rows with the same id and text are
    deduplicated to exactly one.
    """
    key_col = temp_column_name()
    first_docs = (
        JaccardJoin(documents, id_col, text_col, **options)
        .first_documents()
        .toDF(key_col)
    )
    keyed = documents.withColumn(
        key_col, document_key(id_col, text_col)
    ).dropDuplicates([key_col])
    return keyed.join(first_docs, key_col, "semi").drop(key_col)
