"""Scratch storage for intermediate tables in the cluster's shared folder.

A DataFrame that is read more than once is materialized as Parquet under `spark.checkpoint.dir`.
This truncates its lineage, tolerates executor loss, enables column pruning for each reader, and
gives the planner accurate size statistics. Only folders created by this process are ever deleted.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridwear.errors import GridwearError
from gridwear.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_process_scratch_folders: dict[str, str] = {}
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def _register_exit_cleanup(spark: SparkSession, folder: str) -> str:
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which is also used for MLlib checkpoints.

    It may be left unset only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise GridwearError(
                    f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
                )
            folder = _register_exit_cleanup(
                spark, "file:" + tempfile.mkdtemp(prefix="gridwear-")
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted on process exit."""
    shared_folder = get_shared_folder(spark)
    with _lock:
        if shared_folder not in _process_scratch_folders:
            _process_scratch_folders[shared_folder] = _register_exit_cleanup(
                spark, f"{shared_folder}/gridwear-{uuid.uuid4().hex}"
            )
    return f"{_process_scratch_folders[shared_folder]}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and return the stored copy."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    if (scoped_paths := _scope.get()) is not None:
        scoped_paths.append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits.

    Results must be written elsewhere before then.
    """
    scoped_paths: list[str] = []
    token = _scope.set(scoped_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted coefficients.

    Uses Arrow to avoid starting Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
