"""A directory of named result tables shared between jobs."""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridwear.errors import MissingTableError
from gridwear.session import run_in_parallel
from gridwear.sources import buckets, csv_files, exports, files
from gridwear.sources.schemas import Schema, to_ddl
from gridwear.sources.scratch import new_scratch_path, create_local_df

log = logging.getLogger(__name__)


class Warehouse:
    """Versioned Parquet tables and CSV exports under one root directory, temporary by default.

    Each write creates a new version directory, such as `<root>/<table>/v000001`, and readers use
    the latest one with a `_SUCCESS` marker. Overwrites are therefore atomic, can read from the
    table's previous version, and leave the table intact if a job fails midway. Only one writer per
    table is supported at a time. Each instance retains the last two versions that it wrote and
    never deletes versions from earlier runs.

    Exports are not versioned: `<root>/<export>` contains only the rows of the latest export.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "warehouse")
        self._written: dict[str, dict[str, Callable[[], DataFrame]]] = defaultdict(dict)

    def _versions(self, name: str) -> list[int]:
        children = files.list_child_names(self.spark, f"{self.root}/{name}")
        return sorted(
            int(child[1:]) for child in children if re.fullmatch(r"v\d+", child)
        )

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def _next_folder(self, name: str) -> str:
        return self._folder(name, max(self._versions(name), default=0) + 1)

    def _commit(
        self, name: str, path: str, read_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        # Create the _SUCCESS marker explicitly because some clusters disable Spark's own.
        fs, marker_path = files.resolve_hadoop_path(self.spark, f"{path}/_SUCCESS")
        fs.createNewFile(marker_path)
        self._written[name][path] = read_fn
        self._drop_superseded(name)
        return read_fn()

    def location(self, name: str) -> str | None:
        """Return the path of the table's latest committed version, or None if there is none."""
        paths = (
            self._folder(name, version) for version in reversed(self._versions(name))
        )
        return next(
            (p for p in paths if files.exists(self.spark, f"{p}/_SUCCESS")), None
        )

    def version(self, name: str) -> str | None:
        """Return the name of the table's current version, or None if there is none."""
        path = self.location(name)
        return path and path.rpartition("/")[2]

    def own_versions(self) -> dict[str, str]:
        """Return the latest version of each table written by this instance."""
        return {
            name: max(paths).rpartition("/")[2]
            for name, paths in self._written.items()
            if paths
        }

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.location(name) is not None

    def _required_location(self, name: str) -> str:
        path = self.location(name)
        if path is None:
            raise MissingTableError(f"table {name} has not been stored in {self.root}")
        return path

    def read(self, name: str) -> DataFrame:
        """Read the table's current version. Raises `MissingTableError` if it does not exist."""
        path = self._required_location(name)
        read_fn = self._written[name].get(path)
        return read_fn() if read_fn else buckets.read(self.spark, path)

    def read_optional(self, name: str) -> DataFrame | None:
        """Read a table, or log a warning and return None if it is missing or unreadable."""
        try:
            return self.read(name)
        except (MissingTableError, PySparkException, Py4JJavaError) as error:
            log.warning("going on without %s: %s", name, str(error).splitlines()[0])
            return None

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table, partitioned by `partition_by`, and return the stored rows."""
        path = self._next_folder(name)
        df.write.partitionBy(*partition_by).parquet(path)
        schema = df.schema
        stored_df = self._commit(
            name, path, lambda: self.spark.read.schema(schema).parquet(path)
        )
        return stored_df.select(df.columns)

    def write_bucketed(
        self, name: str, df: DataFrame, key: str = "asset_id"
    ) -> DataFrame:
        """Like `write`, but bucket the table by a unique join key so joins avoid shuffling it."""
        path = self._next_folder(name)
        stored_df = buckets.write(df, path, key)
        return self._commit(name, path, lambda: stored_df)

    def write_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel and return their stored rows."""
        writes = [partial(self.write, name, df) for name, df in dfs.items()]
        return dict(zip(dfs, run_in_parallel(self.spark, writes), strict=True))

    def append_new(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append rows whose non-null keys are not already present, without rewriting the table.

        The append is idempotent, and retrying an interrupted one completes it. Existing rows are
        filtered to the input's min/max range of the first key, so a first key that increases over
        time enables Parquet data skipping.
        """
        if not self.has(name):
            return self.write(name, df)
        min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
        if min_key is not None:
            existing_df = self.read(name).filter(col(keys[0]).between(min_key, max_key))
            new_df = df.join(existing_df, list(keys), "anti").select(
                existing_df.columns
            )
            new_df.write.mode("append").parquet(self.location(name))
        return self.read(name)

    def _drop_superseded(self, name: str) -> None:
        """Delete all but the last two versions of the table written by this instance."""
        for path in list(self._written[name])[:-2]:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            del self._written[name][path]

    def export_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Overwrite a CSV export and return its output directory."""
        path = f"{self.root}/{name}"
        exports.publish(df, path, f"{self.root}/_staging", partition_by)
        log.info("exported %s to %s", name, path)
        return path

    def export_all(self, dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite several CSV exports in parallel."""
        run_in_parallel(
            self.spark, [partial(self.export_csv, *item) for item in dfs.items()]
        )

    def read_csv(
        self, name: str, schema: Schema, *, optional: bool = False
    ) -> DataFrame:
        """Read a CSV export. If it is missing, raise, or return an empty DataFrame if optional."""
        path = f"{self.root}/{name}"
        if exports.is_complete(self.spark, path):
            return csv_files.read_csv(self.spark, path, schema)
        if not optional:
            raise MissingTableError(f"there is no whole export at {path}")
        log.warning("export %s is missing and counts as empty", name)
        return create_local_df(self.spark, [], to_ddl(schema))
