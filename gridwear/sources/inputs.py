"""Readers for the fault log, the asset register and delivered model scores, from Parquet or CSV.

An input may be a directory of deliveries whose files differ in their columns and in column order,
names and types. Columns are matched across files by name, never by position.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    isnotnull,
    isnull,
    when,
)

from gridwear.errors import MissingTableError
from gridwear.sources import files, schemas
from gridwear.sources.csv_files import BYTE_ORDER_MARK
from gridwear.sources.deliveries import Deliveries, group_files, read_parquet_by_layout

# Set to false if no CSV field contains a line break, so Spark can split a file across tasks.
MULTI_LINE_SETTING = "spark.gridwear.csv.multiLine"

_MEGABYTE = 1 << 20
_MALFORMED = "_malformed"


def is_csv(path: str) -> bool:
    """Return whether a file or directory name ends in `.csv`; other paths are read as Parquet."""
    return path.rstrip("/").lower().endswith(".csv")


def _read_csv_by_header(
    spark: SparkSession, path: str, infer_types: bool = False
) -> list[DataFrame]:
    """Return one DataFrame per distinct CSV header, each with a corrupt record column."""
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "true")
    read = partial(spark.read.csv, header=True, multiLine=multi_line, escape='"')

    def read_file_group(paths: list[str]) -> DataFrame:
        schema = read(paths, inferSchema=infer_types).schema.add(_MALFORMED, "string")
        reader = spark.read.options(
            columnNameOfCorruptRecord=_MALFORMED, columnPruning=False
        )
        return reader.csv(paths, schema, **read.keywords)

    return [
        read_file_group(paths)
        for paths in group_files(spark, path, partial(files.read_first_line, spark))
    ]


def _nullify_malformed_rows(part: DataFrame) -> DataFrame:
    is_valid = isnull(_MALFORMED)
    indexed_columns = enumerate(part.columns[:-1])
    return part.select(
        *(when(is_valid, part[index]).alias(name) for index, name in indexed_columns)
    )


def _read_by_layout(
    spark: SparkSession, path: str, infer_types: bool = False
) -> list[DataFrame]:
    """Return one DataFrame per distinct column layout among the input files."""
    if not files.exists(spark, path):
        raise MissingTableError(f"there is no input at {path}")
    if is_csv(path):
        return list(
            map(_nullify_malformed_rows, _read_csv_by_header(spark, path, infer_types))
        )
    return read_parquet_by_layout(spark, path)


def read_table(
    spark: SparkSession, path: str, *, infer_types: bool = False
) -> DataFrame:
    """Read a file or directory that has no declared schema, merging the schemas of its files.

    CSV files need a header. Their columns are strings unless `infer_types` is set, so IDs keep
    their leading zeros. A row with too few or too many fields is read as all nulls and is later
    rejected during cleaning.
    """
    parts = _read_by_layout(spark, path, infer_types)
    if len(parts) == 1:
        return parts[0]
    schema = schemas.merge_schemas(parts)
    return reduce(DataFrame.union, (schemas.conform(part, schema) for part in parts))


def read_malformed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file`, `text` and `first_field` of each CSV row that does not match its header."""

    def select_malformed_rows(part: DataFrame) -> DataFrame:
        # Spark disallows queries on only the corrupt record column, so include a data column.
        columns = (input_file_name(), _MALFORMED, part[0])
        malformed_df = part.filter(isnotnull(_MALFORMED)).select(*columns)
        return malformed_df.toDF("file", "text", "first_field")

    return reduce(
        DataFrame.union, map(select_malformed_rows, _read_csv_by_header(spark, path))
    )


def find_first_existing_path(
    spark: SparkSession, candidates: Iterable[str]
) -> str | None:
    """Return the first candidate path that exists, or None."""
    return next((path for path in candidates if files.exists(spark, path)), None)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim the column names and join their words with underscores."""
    return df.toDF(*map(_normalize_header, df.columns))


def _normalize_header(header: str) -> str:
    return "_".join(header.removeprefix(BYTE_ORDER_MARK).split())


def rename_source_columns(headers: Mapping[str, str], df: DataFrame) -> DataFrame:
    """Rename source columns to their canonical names, coalescing the two where both exist."""
    df = normalize_headers(df)
    existing_columns = set(df.columns)
    renames = {
        _normalize_header(h): name
        for name, h in headers.items()
        if _normalize_header(h) in existing_columns
    }
    conflicts = {
        header: name
        for header, name in renames.items()
        if name in existing_columns and name != header
    }
    renamed_df = df.toDF(
        *(c if c in conflicts else renames.get(c, c) for c in df.columns)
    )
    for header, name in conflicts.items():
        coalesced = coalesce(*(col(column).cast("string") for column in (name, header)))
        renamed_df = renamed_df.withColumn(name, coalesced)
    return renamed_df


def _rename_register_columns(headers: Mapping[str, str], df: DataFrame) -> DataFrame:
    """Apply `rename_source_columns`, falling back to the ID column if `asset_id` is missing."""
    df = rename_source_columns(headers, df)
    if "asset_id" in df.columns:
        return df
    return rename_source_columns({"asset_id": schemas.REGISTER_ID_HEADER}, df)


def open_faults(
    spark: SparkSession, path: str, headers=schemas.SOURCE_HEADERS
) -> Deliveries:
    """Open the fault log files, accepting canonical column names or the source system's `headers`.

    Raises an error if any file is missing a required column.
    """
    parts = [
        rename_source_columns(headers, part) for part in _read_by_layout(spark, path)
    ]
    deliveries = Deliveries(schemas.RAW_FAULTS, parts)
    return deliveries.require(schemas.REQUIRED_IN_FAULTS, "the fault log")


def open_register(
    spark: SparkSession, path: str, headers=schemas.SOURCE_HEADERS
) -> Deliveries:
    """Open the asset register files like `open_faults`; the asset ID column may be named ID."""
    parts = [
        _rename_register_columns(headers, part) for part in _read_by_layout(spark, path)
    ]
    deliveries = Deliveries(schemas.RAW_REGISTER, parts)
    return deliveries.require(schemas.REQUIRED_IN_REGISTER, "the asset register")


def read_faults(
    spark: SparkSession,
    path: str,
    headers=schemas.SOURCE_HEADERS,
    *,
    numbered: bool = False,
) -> DataFrame:
    """Read the raw fault log with its declared schema. Missing optional columns are null.

    If the log has no `row_no`, it is generated in read order. Generated numbers are not unique
    across deliveries, so set `numbered` to require the column in the source.
    """
    required_columns = ["row_no"] if numbered else []
    return (
        open_faults(spark, path, headers)
        .require(required_columns, "the fault log")
        .rows()
    )


def read_register(
    spark: SparkSession, path: str, headers=schemas.SOURCE_HEADERS
) -> DataFrame:
    """Read the raw asset register with its declared schema, like `read_faults`."""
    return open_register(spark, path, headers).rows()


def read_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring runs from an external modelling system. Missing horizons are null."""
    deliveries = Deliveries(schemas.MODEL_SCORES, _read_by_layout(spark, path))
    return deliveries.require(
        ("asset_id", "model_name", "scored_at"), "the model scores"
    ).rows()


def read_fault_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw faults from a landing directory of Parquet deliveries, or from a single one."""
    if not files.exists(spark, path):
        raise MissingTableError(f"there is no input at {path}")
    reader = spark.readStream.schema(schemas.to_ddl(schemas.RAW_FAULTS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts a directory or a glob, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def spread(
    raw_df: DataFrame, path: str, partition_columns: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Repartition an input if it has too few files to use all cores.

    Parsing costs several times as much as the shuffle. Spark splits large Parquet files itself,
    but multiline CSV files are not splittable, so no upper size limit applies to those.
    """
    spark = raw_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_files, total_bytes = files.count_and_size(spark, path)
    if is_csv(path) and spark.conf.get(MULTI_LINE_SETTING, "true").lower() == "true":
        num_partitions = max(num_cores, math.ceil(total_bytes / (128 * _MEGABYTE)))
        return (
            raw_df.repartition(num_partitions, *partition_columns)
            if num_files < num_partitions and total_bytes > _MEGABYTE
            else raw_df
        )
    if (
        2 * num_files <= num_cores
        and _MEGABYTE < total_bytes < num_cores * 32 * _MEGABYTE
    ):
        return raw_df.repartition(num_cores, *partition_columns)
    return raw_df
