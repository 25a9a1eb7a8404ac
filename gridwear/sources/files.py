"""File utilities that work on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Footer reads and renames are I/O-bound, so many can run at once.
_CONCURRENT_REQUESTS = 32


def map_concurrently(func: Callable, *iterables: Iterable) -> list:
    """Like `map`, but run in a thread pool; intended for small file system requests."""
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, *iterables))


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path and their total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_files_recursively(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the relative paths of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory():
            yield from (
                f"{name}/{subpath}"
                for subpath in list_files_recursively(spark, f"{folder}/{name}")
            )
        else:
            yield name


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash that changes when a file at or under `paths` is added, removed or modified."""
    if not (existing_paths := [path for path in paths if exists(spark, path)]):
        return ""
    files_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 text file, which may be compressed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop
    codec = hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(
        hadoop_path
    )
    stream = fs.open(hadoop_path)
    line = hadoop.io.Text()
    with closing(
        hadoop.util.LineReader(codec.createInputStream(stream) if codec else stream)
    ) as reader:
        reader.readLine(line)
    return line.toString()


def parquet_schema_reader(spark: SparkSession, *, strict: bool = True) -> Callable:
    """Return a function that reads the schema from a Parquet file's footer as a string.

    For a file without a footer, the function raises if `strict` is set and returns None otherwise.
    It always raises if the file system is unreachable.
    """
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsc.hadoopConfiguration()
    read_footer = apache.parquet.hadoop.ParquetFileReader.readFooter
    to_hadoop_path = apache.hadoop.fs.Path
    skip_row_groups = (
        apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    )

    def read_schema(path: str) -> str | None:
        try:
            footer = read_footer(hadoop_conf, to_hadoop_path(path), skip_row_groups)
        except Py4JJavaError as error:
            if strict or "is not a Parquet file" not in str(error):
                raise
            return None
        return footer.getFileMetaData().getSchema().toString()

    return read_schema


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file, overwriting any existing content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def replace_file_atomically(spark: SparkSession, path: str, new_file: str) -> None:
    """Atomically rename `new_file` to `path`, overwriting any existing file."""
    (fs, target), (_, source) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_file
    )
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    fs.mkdirs(target.getParent())
    file_context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(fs.makeQualified(source), fs.makeQualified(target), options)


def publish_folder(spark: SparkSession, path: str, new_folder: str) -> None:
    """Atomically rename `new_folder` to `path`, which must not already exist."""
    (fs, target), (_, source) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_folder
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not publish {new_folder} as {path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path under `parent` and delete anything written there on exit."""
    temp_path = f"{parent}/{uuid.uuid4().hex}"
    try:
        yield temp_path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
        fs.delete(hadoop_path, True)
