"""Categorical column operations: resolve conflicts, collect distinct values, group rare ones.

Rows are pre-aggregated by (group, value) before the per-group aggregation. Unlike with `mode` or
`collect_set`, no task has to hold all the values of a skewed group in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from gridwear.operators.joins import join_lookup


def aggregate_text_columns(
    df: DataFrame,
    keys: Sequence[str],
    mode_columns: Sequence[str],
    earliest_columns: Sequence[str] = (),
    *,
    subtotals: Sequence[Column] = (),
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate to one row per key, choosing a non-null value for each text column if one exists.

    `mode_columns` take their most frequent value, the smallest on ties. `earliest_columns`
    take the value with the lowest `row_no`.

    Rows with identical keys and text are pre-aggregated, so only distinct combinations are
    repartitioned by the first key. Other aggregates can share the scan: `subtotals` are partial
    aggregates per combination, and `totals` merge those partial results per key.
    """
    columns = [*mode_columns, *earliest_columns]
    first_row = F.min("row_no") if earliest_columns else lit(0)
    partial_df = df.groupBy(*keys, *columns).agg(
        F.count("*").alias("votes"), first_row.alias("first_row"), *subtotals
    )
    value_counts = dict.fromkeys(mode_columns, col("votes"))
    if len(columns) > 1:
        partial_df = partial_df.repartition(keys[0])
        value_counts = {
            name: F.sum("votes").over(Window.partitionBy(*keys, name))
            for name in mode_columns
        }
    counts_df = partial_df.withColumns(
        {f"_votes_{name}": count for name, count in value_counts.items()}
    )

    def select_value(name: str) -> Column:
        sort_key = (
            col("first_row") if name in earliest_columns else -col(f"_votes_{name}")
        )
        return F.min(when(isnotnull(name), struct(sort_key, name)))[name].alias(name)

    return counts_df.groupBy(*keys).agg(*map(select_value, columns), *totals)


def collect_distinct_ordered(
    df: DataFrame, key: str, value_column: str, order_column: str = "row_no"
) -> DataFrame:
    """Collect each key's distinct non-null `values` into an array, ordered by first occurrence."""
    first_seen_df = df.groupBy(key, value_column).agg(
        F.min(order_column).alias(order_column)
    )
    entries = collect_list(
        when(col(value_column).isNotNull(), struct(order_column, value_column))
    )
    return first_seen_df.groupBy(key).agg(
        sort_array(entries)[value_column].alias("values")
    )


def group_rare_categories(
    df: DataFrame, column: str, min_rows: int, other_label: str = "Other"
) -> DataFrame:
    """Relabel non-null values found in fewer than `min_rows` rows of a materialized DataFrame."""
    rare_df = (
        df.groupBy(column)
        .count()
        .filter(col("count") < min_rows)
        .select(column, lit(other_label).alias("_folded"))
    )
    relabeled_df = join_lookup(df, rare_df, [column]).withColumn(
        column, coalesce("_folded", column)
    )
    return relabeled_df.select(df.columns)
