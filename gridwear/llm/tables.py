"""Helpers for materialising intermediates, bounded sampling and low-shuffle joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gridwear.llm.buffers import apply_buffer_defaults
from gridwear.operators.joins import salted_join
from gridwear.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 1 << 19

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_BUCKETS = 1 << 60


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared storage and clean up shuffle files it no longer needs."""
    apply_buffer_defaults(df.sparkSession)
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `key`, so partitioning does not affect the result."""
    hash_bucket = pmod(xxhash64(key), lit(_HASH_BUCKETS))
    # Pre-filter so that each task does not emit its own `max_rows` rows to the global limit.
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return (
        df.filter(hash_bucket < fraction * _HASH_BUCKETS)
        .orderBy(hash_bucket, key)
        .limit(max_rows)
    )


def bloom_filter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    The keys are broadcast as a fixed-size bitmap. The false positive rate grows with the number
    of keys, so callers must follow this with an exact join.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("bitmap_word")).agg(
        bit_or(bit_mask).alias("bitmap_bits")
    )
    is_bit_set = (word_index == col("bitmap_word")) & (
        col("bitmap_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(broadcast(bitmap_df), is_bit_set, "semi")


def filter_duplicate_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the rows whose key occurs more than once, joined with the per-key `aggregates`.

    `df` is scanned three times, so it should be cheap to compute. Only its keys are fully shuffled.
    """
    key_stats_df = df.groupBy(key).agg((count("*") > 1).alias("is_shared"), *aggregates)
    duplicate_keys_df = stored(key_stats_df.filter("is_shared").drop("is_shared"))
    return salted_join(
        bloom_filter_by_key(df, duplicate_keys_df, key),
        duplicate_keys_df,
        [key],
        "inner",
    )
