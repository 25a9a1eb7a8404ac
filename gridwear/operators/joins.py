"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from gridwear.errors import JoinCardinalityError
from gridwear.functions.numbers import map_lookup
from gridwear.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 16 << 20
ROWS_PER_SALT_BUCKET = 100_000

_KEY_HASH_BUCKETS = 16_384
_UNIQUE_SIDES = {
    "one_to_one": ("left", "right"),
    "one_to_many": ("left",),
    "many_to_one": ("right",),
    "many_to_many": (),
}


def _salt_buckets_per_key(
    rows: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> Column | None:
    """Return a column with the number of salt buckets for each key, or None if no key is skewed.

    Keys are counted by hash bucket, which bounds the size of both the aggregation and its result.
    """
    # Cast so that the other side's keys hash to the same buckets even if their type differs.
    cast_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    hash_bucket = pmod(F.hash(*cast_keys), lit(_KEY_HASH_BUCKETS))
    skewed_counts = dict(
        rows.groupBy(hash_bucket)
        .count()
        .filter(col("count") > rows_per_slice)
        .collect()
    )
    target_size = max(
        rows_per_slice, 4 * sum(skewed_counts.values()) // _KEY_HASH_BUCKETS
    )
    salt_counts = {
        key: math.ceil(size / target_size)
        for key, size in skewed_counts.items()
        if size > target_size
    }
    return map_lookup(hash_bucket, salt_counts, 1) if salt_counts else None


def _salt_join_inputs(
    rows: DataFrame, other: DataFrame, num_salts: Column | None, salt_column: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt `rows` and replicate `other` for each salt value; return both and the extra join keys.

    The salt is a hash of the row's content, so it is deterministic across task retries.
    """
    if num_salts is None:
        return rows, other, []
    salted = rows.withColumn(salt_column, pmod(F.hash("*"), num_salts))
    return (
        salted,
        other.withColumn(salt_column, explode(sequence(lit(0), num_salts - 1))),
        [salt_column],
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a left, inner or anti join, salting skewed keys in `rows` to spread them across tasks.

    Detecting skew costs one extra scan of `rows`. If no key is skewed, this is a regular join.
    """
    if how not in ("left", "inner", "anti"):
        raise ValueError(f"a {how} join cannot be salted")
    rows, other, salt_keys = _salt_join_inputs(
        rows, other, _salt_buckets_per_key(rows, keys, rows_per_slice), "_salt"
    )
    return rows.join(other, [*keys, *salt_keys], how).drop(*salt_keys)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a left or inner join that handles key skew on either or both sides."""
    num_right_salts = _salt_buckets_per_key(right, keys, rows_per_slice)
    if num_right_salts is None:
        return salted_join(left, right, keys, how, rows_per_slice=rows_per_slice)
    salted_right, replicated_left, salt_keys = _salt_join_inputs(
        right, left, num_right_salts, "_right_salt"
    )
    matched = salted_join(
        replicated_left,
        salted_right,
        [*keys, *salt_keys],
        "inner",
        rows_per_slice=rows_per_slice,
    )
    if how == "inner":
        return matched.drop(*salt_keys)
    right_keys = right.select(*keys).distinct()
    unmatched = salted_join(
        left, right_keys, keys, "anti", rows_per_slice=rows_per_slice
    )
    return matched.drop(*salt_keys).unionByName(unmatched, allowMissingColumns=True)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a lookup table that is usually small, such as one row per asset type or per file.

    Broadcast it if it is within the row and byte limits; otherwise fall back to a salted join.
    """
    total_bytes = F.sum(octet_length(to_json(struct("*"))))
    partition_window = Window.partitionBy(spark_partition_id())
    limited = lookup.limit(broadcast_rows + 1)
    size_checked = limited.withColumn(
        "_fits", total_bytes.over(partition_window) <= BROADCAST_BYTES
    )
    # Collect the values to the driver only if their total size is within the byte limit.
    masked_columns = (
        when(col("_fits"), col(name)).alias(name) for name in lookup.columns
    )
    collected = size_checked.select("_fits", *masked_columns).toArrow()
    if collected.num_rows > broadcast_rows or not all(
        collected["_fits"][:1].to_pylist()
    ):
        return salted_join(rows, lookup, keys, how)
    local_lookup = rows.sparkSession.createDataFrame(
        collected.drop_columns("_fits"), lookup.schema
    )
    return rows.join(broadcast(local_lookup), list(keys), how)


def _require_unique(df: DataFrame, keys: Sequence[str], side: str) -> None:
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate:
        raise JoinCardinalityError(
            f"the {side} side must be unique but has {duplicate.asDict()}"
        )


def validated_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    relation: str = "many_to_one",
    how: str = "left",
) -> DataFrame:
    """Validate the join cardinality and then join, so duplicate keys cannot silently fan out.

    `relation` is "one_to_one", "one_to_many", "many_to_one" or "many_to_many"; a violation raises
    `JoinCardinalityError`. Null keys match each other. Non-key columns present on both sides are
    logged and kept with the suffixes _x and _y.
    """
    if relation not in _UNIQUE_SIDES:
        raise ValueError(f"relation must be one of {', '.join(_UNIQUE_SIDES)}")
    sides = {"left": left, "right": right}
    for side in _UNIQUE_SIDES[relation]:
        sides[side] = materialize(sides[side])
        _require_unique(sides[side], keys, side)
    shared_columns = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    if shared_columns:
        log.info(
            "both sides of the join have the columns %s", ", ".join(shared_columns)
        )

    def prepare_side(side: str, suffix: str) -> DataFrame:
        renamed = sides[side].withColumnsRenamed(
            {name: name + suffix for name in shared_columns}
        )
        return renamed.withColumn("_key", struct(*keys)).drop(*keys)

    join_fn = salted_join if how in ("left", "inner") else DataFrame.join
    joined = join_fn(
        prepare_side("left", "_x"), prepare_side("right", "_y"), ["_key"], how
    )
    return joined.select("_key.*", "*").drop("_key")


def add_missing_columns(
    df: DataFrame, master: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join in any of `columns` that are missing from `df` and available in the asset master."""
    missing = [
        name for name in columns if name not in df.columns and name in master.columns
    ]
    return (
        df.join(master.select("asset_id", *missing), "asset_id", "left")
        if missing
        else df
    )
