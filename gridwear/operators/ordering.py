"""Running totals and ranks over groups that may be too large for a single task."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lead,
    lit,
    monotonically_increasing_id,
    nvl,
    row_number,
    spark_partition_id,
    struct,
)

from gridwear.operators.joins import join_lookup
from gridwear.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def range_partition(
    frame: DataFrame, order: Sequence[Column | str], max_rows: int | None = None
) -> DataFrame:
    """Range-partition the rows by `order` and record each partition (block) ID in `BLOCK_COLUMN`.

    Spark resamples the range bounds for each plan, so the result is materialized to give every
    consumer the same blocks. Rows with equal keys share a block. If any block exceeds `max_rows`,
    the rows are repartitioned with a partition count derived from that limit.
    """

    def materialize_blocks(partitioned: DataFrame) -> DataFrame:
        return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))

    blocks = materialize_blocks(frame.repartitionByRange(*order))
    if max_rows:
        max_block_rows, total_rows = (
            blocks.groupBy(BLOCK_COLUMN)
            .count()
            .agg(F.max("count"), F.sum("count"))
            .first()
        )
        if total_rows and max_block_rows > max_rows:
            return materialize_blocks(
                blocks.repartitionByRange(math.ceil(2 * total_rows / max_rows), *order)
            )
    return blocks


def _prefix_sums_within_blocks(
    sorted_df: DataFrame, by: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Replace `sum_columns` with their per-group prefix sums within each sorted partition.

    Each partition's last row is emitted a second time, with `_closing` set to true.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_rows = []
        for batch in batches:
            # Prepend the previous batch's last row to carry its group's sums into this batch.
            rows = (
                pa.Table.from_batches([*carry_rows, batch])
                .combine_chunks()
                .to_batches()[0]
            )
            is_group_start = np.zeros(len(rows), bool)
            for key in by:
                codes = rows[key].dictionary_encode("encode").indices.to_numpy()
                is_group_start[1:] |= codes[1:] != codes[:-1]
            group_start_idx = np.maximum.accumulate(
                np.arange(len(rows)) * is_group_start
            )
            columns = dict(zip(rows.column_names, rows.columns, strict=True))
            for name in sum_columns:
                sums = np.cumsum(increments := rows[name].to_numpy())
                columns[name] = sums - (sums - increments)[group_start_idx]
            rows = pa.record_batch(columns, schema=batch.schema).slice(len(carry_rows))
            carry_rows = [rows.slice(len(rows) - 1)]
            yield rows.append_column("_closing", pa.repeat(False, len(rows)))
        yield from (
            row.append_column("_closing", pa.array([True])) for row in carry_rows
        )

    return sorted_df.mapInArrow(
        accumulate, sorted_df.withColumn("_closing", lit(True)).schema
    )


def running_totals(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
    *,
    with_group_totals: bool = False,
) -> DataFrame:
    """Add an inclusive per-group running total for each integer expression in `totals`.

    A regular window would sort each group in a single task. Instead, rows are shuffled once into
    sorted blocks that are summed independently. Only a block's first group can start in an earlier
    block, so one carry per block completes the sums. Ties in `order` are ordered arbitrarily, and
    nulls count as 0. `with_group_totals` also adds each group's final sums as `<name>_total`.
    """
    increments = {name: nvl(expr.cast("long"), lit(0)) for name, expr in totals.items()}
    sorted_df = frame.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    prefix_sums = _prefix_sums_within_blocks(
        sorted_df.withColumns(increments), list(by), list(totals)
    )
    blocks = materialize(prefix_sums.withColumn(BLOCK_COLUMN, spark_partition_id()))
    blocks = blocks.withColumn("_group", struct(lit(True).alias("_any"), *by))
    block_window = Window.partitionBy("_closing").orderBy(BLOCK_COLUMN)
    cumulative_window = Window.partitionBy("_group").orderBy(BLOCK_COLUMN)
    carries = (
        blocks.filter("_closing")
        .repartition(1)
        .select(
            lead(BLOCK_COLUMN).over(block_window).alias(BLOCK_COLUMN),
            "_group",
            struct(
                *(F.sum(name).over(cumulative_window).alias(name) for name in totals)
            ).alias("_carry"),
        )
    )
    # Safe to broadcast: there is at most one carry row per block.
    rows = blocks.filter(~col("_closing")).join(
        broadcast(carries), [BLOCK_COLUMN, "_group"], "left"
    )
    rows = rows.withColumns({n: col(n) + nvl(col("_carry")[n], lit(0)) for n in totals})
    if with_group_totals:
        group_totals = (
            F.sum(expr).alias(f"{name}_total") for name, expr in increments.items()
        )
        grouped = blocks.filter(~col("_closing")).groupBy("_group")
        rows = join_lookup(rows, grouped.agg(*group_totals), ["_group"])
    return rows.drop(BLOCK_COLUMN, "_group", "_closing", "_carry")


def with_rank(
    frame: DataFrame,
    name: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    *,
    with_group_size: bool = False,
) -> DataFrame:
    """Number each group's rows from 1, like `row_number`, without forcing a group into one task.

    Rows are shuffled once into sorted blocks. A row's rank is its position in the block plus an
    offset per group and block. `with_group_size` also adds the group's row count as `<name>_total`.
    """
    sorted_df = frame.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    run_key = struct(spark_partition_id().alias(BLOCK_COLUMN), *by)
    rows = materialize(
        sorted_df.withColumns(
            {"_run": run_key, "_place": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*(col("_run")[key] for key in by))
    size = col("size")
    preceding_count = F.sum(size).over(group_window.orderBy("first")) - size
    offsets = (
        rows.groupBy("_run")
        .agg(F.count("*").alias("size"), F.min("_place").alias("first"))
        .select(
            "_run",
            (preceding_count + 1 - col("first")).alias("_offset"),
            F.sum(size).over(group_window).alias("_size"),
        )
    )
    rank_columns = {name: col("_place") + col("_offset")}
    if with_group_size:
        rank_columns[f"{name}_total"] = col("_size")
    ranked = join_lookup(rows, offsets, ["_run"]).withColumns(rank_columns)
    return ranked.drop("_run", "_place", "_offset", "_size")


def top_n(
    frame: DataFrame, count: int, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Return the top `count` rows, ranked from 1. Each task retains only its local top rows."""
    top_rows = frame.orderBy(*order).limit(count)
    return top_rows.withColumn(name, row_number().over(Window.orderBy(*order)))


def order_by_score_desc(score: str) -> list[Column]:
    """Return sort keys for descending score, with ties broken by `asset_id`.

    Scores are rounded to nine decimals so that floating-point noise does not affect the order.
    """
    return [F.round(score, 9).desc_nulls_last(), col("asset_id")]
