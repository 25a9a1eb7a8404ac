"""Ingest fault files from a landing directory, handling schema drift in column names and types.

A file stream has a fixed schema, so this job streams only the paths of new files. Each micro-batch
groups its files by Parquet footer schema, conforms each group to the declared schema, and publishes
the rows as one directory. Downstream streaming jobs read those directories with `read_landed`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridwear.errors import MissingTableError
from gridwear.sources import files, inputs, schemas
from gridwear.sources.deliveries import Deliveries, escape_glob, group_by_layout
from gridwear.sources.scratch import create_local_df
from gridwear.sources.warehouse import Warehouse
from gridwear.streaming import sinks

LANDED_FAULTS = "landed_faults"
LANDED_FILES = "landed_files"
# Limits the number of file paths collected to the driver per micro-batch.
FILES_PER_BATCH = 10_000

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RECEIPT_SCHEMA = (
    "batch_id bigint, file string, status string, missing_columns array<string>"
)
# The leading underscore makes Spark skip the receipts when reading a batch's data files.
_BATCH_RECEIPTS_PATH = "_receipts/files"
# Row numbers generated here would not be unique across batches, so files must include `row_no`.
_REQUIRED_COLUMNS = ("row_no", *schemas.REQUIRED_IN_FAULTS)


def _validate_files(
    spark: SparkSession, landing: str, paths: list[str]
) -> tuple[list[DataFrame], list[tuple]]:
    """Return one DataFrame per valid schema, and each file's path, status and missing columns."""
    valid_dfs, file_statuses = [], []
    paths_by_schema = group_by_layout(
        paths, files.parquet_schema_reader(spark, strict=False)
    )
    for schema, group in paths_by_schema.items():
        if schema is None:
            file_statuses += [(path, "not_parquet", []) for path in group]
            continue
        raw_df = spark.read.option("basePath", landing).parquet(
            *map(escape_glob, group)
        )
        renamed_df = inputs.rename_source_columns(schemas.SOURCE_HEADERS, raw_df)
        missing = [
            column for column in _REQUIRED_COLUMNS if column not in renamed_df.columns
        ]
        file_statuses += [
            (path, "missing_columns" if missing else "loaded", missing)
            for path in group
        ]
        if not missing:
            valid_dfs.append(renamed_df)
    return valid_dfs, file_statuses


def _find_unprocessed_files(warehouse: Warehouse, listing: DataFrame) -> list[str]:
    """Return listed files that have no receipt. Unusual file names can make Spark relist others."""
    paths_df = listing.toDF("file").distinct()
    if warehouse.has(LANDED_FILES):
        paths_df = paths_df.join(warehouse.read(LANDED_FILES), "file", "anti")
    return [row.file for row in paths_df.collect()]


def _ingest_batch(
    warehouse: Warehouse, landing: str, listing: DataFrame, batch_id: int
) -> None:
    """Publish a batch's rows and receipts atomically, so that a replay sees both or neither."""
    spark = warehouse.spark
    batch_dir = f"{warehouse.root}/{LANDED_FAULTS}/batch-{batch_id:09d}"
    if not files.exists(spark, batch_dir):
        valid_dfs, file_statuses = _validate_files(
            spark, landing, _find_unprocessed_files(warehouse, listing)
        )
        receipts_df = create_local_df(
            spark, [(batch_id, *row) for row in file_statuses], _RECEIPT_SCHEMA
        )
        with files.temporary_folder(spark, f"{warehouse.root}/_staging") as staging_dir:
            if valid_dfs:
                Deliveries(schemas.RAW_FAULTS, valid_dfs).rows().write.parquet(
                    staging_dir
                )
            receipts_df.coalesce(1).write.parquet(
                f"{staging_dir}/{_BATCH_RECEIPTS_PATH}"
            )
            files.publish_folder(spark, batch_dir, staging_dir)
    published_df = spark.read.schema(_RECEIPT_SCHEMA).parquet(
        f"{batch_dir}/{_BATCH_RECEIPTS_PATH}"
    )
    warehouse.append_new(LANDED_FILES, published_df, ["batch_id", "file"])


def start_landing(
    landing: str,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest each new Parquet file exactly once and record its status in `LANDED_FILES`.

    Files that are not Parquet, or lack `row_no` or another required column, are recorded and left
    in place without failing the stream. Files must arrive atomically and under new names. Each
    batch is published with a single rename, so the warehouse's file system must support atomic
    directory renames, as HDFS does.
    """
    spark = warehouse.spark
    if not files.exists(spark, landing):
        raise MissingTableError(f"there is no input at {landing}")
    reader = spark.readStream.schema(_LISTING_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    paths_df = reader.load(landing, "binaryFile").select("path")
    writer = paths_df.writeStream.foreachBatch(
        partial(_ingest_batch, warehouse, landing)
    )
    return sinks.start(writer, warehouse, LANDED_FAULTS, every)


def read_landed(warehouse: Warehouse, files_per_batch: int | None = None) -> DataFrame:
    """Read conformed reports as a stream of raw faults. Safe to call before any file has landed."""
    path = f"{warehouse.root}/{LANDED_FAULTS}"
    fs, hadoop_path = files.resolve_hadoop_path(warehouse.spark, path)
    fs.mkdirs(hadoop_path)
    reader = warehouse.spark.readStream.schema(schemas.to_ddl(schemas.RAW_FAULTS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)
