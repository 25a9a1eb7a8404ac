"""Distributed sums of array-valued statistics, such as gradients and Hessians, over a DataFrame."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

# Maximum number of partial sums merged at one node of the tree aggregation.
FAN_IN = 32

_PARTIAL_SUMS_SCHEMA = "key bigint, total binary"

KeyedArrays = Iterable[tuple[int, np.ndarray]]


def _make_partition_reducer(
    stats_fn: Callable[[pa.RecordBatch], KeyedArrays],
) -> Callable:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        with np.errstate(over="ignore", invalid="ignore"):
            for batch in batches:
                for key, partial_sum in stats_fn(batch):
                    totals[key] = totals.get(key, 0.0) + partial_sum
        if totals:
            serialized_sums = [total.tobytes() for total in totals.values()]
            yield pa.record_batch({"key": list(totals), "total": serialized_sums})

    return reduce_partition


def _decode_partial_sums(batch: pa.RecordBatch) -> KeyedArrays:
    return ((row["key"], np.frombuffer(row["total"])) for row in batch.to_pylist())


def sum_arrays_by_key(
    df: DataFrame,
    num_partitions: int,
    stats_fn: Callable[[pa.RecordBatch], KeyedArrays],
) -> dict[int, np.ndarray]:
    """Sum the arrays that `stats_fn` returns for all batches into one flat array per key.

    Each partition is reduced to one array per key, and the partial sums are merged by tree
    aggregation. Intended for a small number of keys.
    """
    partials_df = df.mapInArrow(_make_partition_reducer(stats_fn), _PARTIAL_SUMS_SCHEMA)
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        grouped_df = partials_df.withColumn(
            "group", spark_partition_id() % num_partitions
        )
        repartitioned_df = grouped_df.repartitionById(num_partitions, "group")
        partials_df = repartitioned_df.mapInArrow(
            _make_partition_reducer(_decode_partial_sums), _PARTIAL_SUMS_SCHEMA
        )
    totals = {}
    for key, partial_sum in partials_df.collect():
        totals[key] = totals.get(key, 0.0) + np.frombuffer(partial_sum)
    return totals


class RowSums:
    """A context manager that caches numeric columns of a non-empty DataFrame for iterative fits.

    In each pass, every task reduces its Arrow batches to one array, and the arrays are merged by
    tree aggregation. Caching preserves lineage, so losing an executor only requires a reread.
    """

    def __init__(self, df: DataFrame, columns: Sequence[Column]):
        double_cols = [
            column.cast("double").alias(f"c{index}")
            for index, column in enumerate(columns)
        ]
        self._rows = df.select(double_cols)
        self._tasks = self._rows.rdd.getNumPartitions()

    def __enter__(self) -> "RowSums":
        self._rows.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._rows.unpersist()

    def total(self, stat_fn: Callable[[np.ndarray], np.ndarray], shape) -> np.ndarray:
        """Sum `stat_fn(matrix)` over all row batches and return an array of the given `shape`."""

        def compute_batch_stats(batch: pa.RecordBatch) -> KeyedArrays:
            return [(0, stat_fn(np.asarray(batch.to_tensor())))]

        return sum_arrays_by_key(self._rows, self._tasks, compute_batch_stats)[
            0
        ].reshape(shape)

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix (X^T X) of the columns."""
        num_cols = len(self._rows.columns)
        return self.total(lambda matrix: matrix.T @ matrix, (num_cols, num_cols))
