"""Find large cliques of near-duplicate texts without pairwise comparison.

Jaccard distance is a metric, so by the triangle inequality any two n-gram sets within half the
maximum distance of the same centre are near duplicates. A group's centre is the set of n-grams
that occur in a majority of the texts in its first block. For edited copies this recovers the
original text, whether or not it is in the table.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from gridwear.llm import minhash, ragged
from gridwear.llm.tables import stored

# Sets this close to the cutoff are left for verification, so rounding error cannot create a link.
_EPSILON = 1e-9


def _compute_centre(words_per_gram: int, block: pa.Table) -> pa.Table:
    ngrams, _ = minhash.ngram_sets(block["text"].combine_chunks(), words_per_gram)
    unique_ngrams, doc_counts = np.unique(ngrams, return_counts=True)
    centre_ngrams = unique_ngrams[2 * doc_counts > len(block)].view(np.int64)
    clique_row = block.select(["clique", "blocks"]).slice(0, 1)
    return clique_row.append_column(
        "centre", ragged.matrix_to_list_array(centre_ngrams[None])
    )


def _filter_near_centre(
    words_per_gram: int, least: float, block: pa.Table, centre: pa.Table
) -> pa.Table:
    members = block.select(["node", "clique", "copies"])
    if not len(block):
        return members
    centre_ngrams = (
        centre["centre"].combine_chunks().flatten().to_numpy().view(np.uint64)
    )
    ngrams, offsets = minhash.ngram_sets(block["text"].combine_chunks(), words_per_gram)
    overlap = ragged.segment_sums(
        np.isin(ngrams, centre_ngrams).astype(np.int64), offsets
    )
    return members.filter(
        overlap >= least * (np.diff(offsets) + len(centre_ngrams) - overlap)
    )


def find_cliques(texts: DataFrame, words_per_gram: int, threshold: float) -> DataFrame:
    """Return `node`, `clique` and `copies` for each text that is close to its group's centre.

    `texts` must be materialized and contain these columns plus `text`. Each group, identified by
    `clique`, is partitioned into `blocks` task-sized blocks, indexed by `block`. Each text is
    shuffled only to its own block, so the cost is linear in the group size.
    """
    centres = (
        texts.filter("block = 0")
        .groupBy("clique")
        .applyInArrow(
            lambda block: _compute_centre(words_per_gram, block),
            "clique long, blocks long, centre array<long>",
        )
    )
    block_centres = centres.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    filter_members = partial(
        _filter_near_centre, words_per_gram, (1 + threshold) / 2 + _EPSILON
    )
    grouped_texts, grouped_centres = (
        df.groupBy("clique", "block") for df in (texts, stored(block_centres))
    )
    members = grouped_texts.cogroup(grouped_centres).applyInArrow(
        lambda block, centre: filter_members(block, centre),
        "node long, clique long, copies long",
    )
    return stored(members)
