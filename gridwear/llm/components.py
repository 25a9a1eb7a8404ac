"""Connected components of a graph with long integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    nvl,
    struct,
    xxhash64,
)

from gridwear.llm.tables import stored
from gridwear.operators.joins import salted_join

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if chunks := [
        np.column_stack([batch["a"], batch["b"]]).ravel() for batch in batches
    ]:
        nodes, endpoints = np.unique(np.concatenate(chunks), return_inverse=True)
        roots = find_component_roots(len(nodes), endpoints[::2], endpoints[1::2])
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merge each node into its leader, the node with the lowest hash among itself and its neighbours.

    Returns the node-to-leader mapping and the remaining edges.
    """
    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    priorities = [
        struct(xxhash64(lit(seed), side), col(side).alias("id")) for side in "ab"
    ]
    leaders = stored(
        endpoints.groupBy("node").agg(F.min(least(*priorities))["id"].alias("leader"))
    )
    for side in "ab":
        joined = salted_join(
            edges, leaders.withColumnRenamed("node", side), [side], "inner"
        )
        edges = joined.withColumn(side, col("leader")).select("a", "b")
        edges = stored(edges.distinct() if side == "a" else _simplify_edges(edges))
    return leaders, edges


def _simplify_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a != b").distinct()


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` (a representative node id) for each node with an edge to another.

    `edges` must have two long columns. Each round of randomized contraction shrinks the graph by a
    constant factor, regardless of topology, until at most `edges_per_task` edges remain. These are
    then processed in a single task.
    """
    edges = stored(_simplify_edges(edges.toDF("a", "b")))
    leader_mappings = []
    while edges.count() > edges_per_task:
        leaders, edges = _contract_graph(edges, len(leader_mappings))
        leader_mappings.append(leaders)
    components = stored(
        edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, component long"
        )
    )
    for leaders in reversed(leader_mappings):
        joined = salted_join(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"]
        )
        components = stored(
            joined.select("node", nvl("component", "leader").alias("component"))
        )
    return components
