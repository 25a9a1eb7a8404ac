"""Parquet folders bucketed by a join key, so that joins on that key avoid a shuffle.

Spark only reads bucketing metadata from its catalog. Each folder stores its bucket spec in a
sidecar file and is registered as an external table just long enough to be written or opened.
Dropping an external table leaves its files intact, and other readers see plain Parquet.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridwear.sources import files

# Number of buckets for new tables; defaults to the number of shuffle partitions.
BUCKETS_SETTING = "spark.gridwear.buckets"

_BUCKET_METADATA_FILE = "_BUCKETS"


@contextmanager
def _temporary_catalog_entry(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, str]]:
    """Yield a unique table name and the folder's qualified path, then drop the table on exit."""
    table_name, (fs, hadoop_path) = (
        f"gridwear_{uuid.uuid4().hex}",
        files.resolve_hadoop_path(spark, folder),
    )
    try:
        yield table_name, fs.makeQualified(hadoop_path).toString()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write(df: DataFrame, folder: str, bucket_key: str) -> DataFrame:
    """Write `df` to a new folder with one sorted file per bucket and return the bucketed table."""
    spark = df.sparkSession
    num_buckets = int(
        spark.conf.get(BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with _temporary_catalog_entry(spark, folder) as (table_name, path):
        writer = (
            df.repartition(num_buckets, bucket_key)
            .write.bucketBy(num_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        writer.saveAsTable(table_name, "parquet", path=path)
        files.write_text(
            spark,
            f"{folder}/{_BUCKET_METADATA_FILE}",
            json.dumps([bucket_key, num_buckets]),
        )
        return spark.table(table_name)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet folder, applying its bucket spec if it has one."""
    unbucketed_df = spark.read.parquet(folder)
    if not files.exists(spark, f"{folder}/{_BUCKET_METADATA_FILE}"):
        return unbucketed_df
    bucket_key, num_buckets = json.loads(
        files.read_first_line(spark, f"{folder}/{_BUCKET_METADATA_FILE}")
    )
    with _temporary_catalog_entry(spark, folder) as (table_name, path):
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({unbucketed_df.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (`{bucket_key}`) SORTED BY (`{bucket_key}`) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)
