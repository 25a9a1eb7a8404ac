"""Helpers for operators implemented as column expressions."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode_outer,
    floor,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    size,
    transform,
    xxhash64,
)

_SCAN_BLOCK = 64


def sanitize_text(column: Column | str) -> Column:
    """Cast to string, replace nulls with the empty string and replace invalid UTF-8 sequences."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def document_key(id_col: str, text_col: str) -> Column:
    """Return a key that identifies documents and sorts them by id (nulls last), then text hash."""
    return F.struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same name."""
    temp_col = temp_column_name()
    # Spark would inline a plain projection into downstream filters and, for a local relation,
    # evaluate it during planning, before constant folding. Using a generator prevents both.
    with_struct = df.withColumn(temp_col, explode_outer(array(struct)))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: with_struct[temp_col][field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would re-evaluate it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def nested_lit(value, data_type: str) -> Column:
    """Build a single literal column from nested lists and dictionaries, such as a fitted model."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, records: Sequence[dict], fields: str
) -> DataFrame:
    """Create a small DataFrame from records without using Python workers or Arrow."""
    return spark.range(0, 1, 1, 1).select(
        inline(nested_lit(records, f"array<struct<{fields}>>"))
    )


def exclusive_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0.

    `merge` must be associative with 0 as its identity. Scanning in blocks avoids copying a growing
    array once per element. `values` should be a column reference or a variable bound by `let`.
    """

    def fold_slice(
        items: Column, offset: Column, length: Column, initial: Column
    ) -> Column:
        return aggregate(
            F.slice(items, offset + 1, length), initial, lambda acc, x: merge(acc, x)
        )

    def scan_within_blocks(block_prefixes: Column) -> Column:
        def prefix_at(_: Column, index: Column) -> Column:
            block_pos = index % _SCAN_BLOCK
            return fold_slice(
                values,
                index - block_pos,
                block_pos,
                block_prefixes[floor(index / _SCAN_BLOCK)],
            )

        return transform(values, prefix_at)

    zero = lit(0)
    block_starts = sequence(zero, size(values), lit(_SCAN_BLOCK))
    totals = transform(
        block_starts, lambda offset: fold_slice(values, offset, lit(_SCAN_BLOCK), zero)
    )
    block_prefixes = let(
        totals,
        lambda t: transform(t, lambda _, block: fold_slice(t, zero, block, zero)),
    )
    return let(block_prefixes, scan_within_blocks)
