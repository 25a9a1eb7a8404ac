"""Helpers for exploding records into rows and unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per record.

    Record values may be literals or columns, including aggregates.
    """
    structs = [struct(*(lit(v).alias(name) for name, v in r.items())) for r in records]
    return inline(array(*structs))


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames by name, adding each one's key as the leading column `label_col`."""
    labelled_dfs = (
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
