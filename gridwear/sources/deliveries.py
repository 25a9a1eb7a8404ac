"""Schema drift handling for inputs whose files differ in their columns and data types.

Spark reads a Parquet folder with a single schema and fails on any file that stores a column as a
different type. Files are therefore grouped by layout (the schema in their footer). Each group is
scanned with its own schema and column pruning, then cast to the declared schema.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, nvl

from gridwear.sources import files, schemas
from gridwear.sources.scratch import create_local_df

LAYOUT_SCHEMA = (
    "layout_no int, files int, first_file string, column_name string, declared_type string, "
    "stored_type string"
)

# Offset that makes generated row numbers sort after any supplied by the source files.
_FIRST_GENERATED_ROW_NO = 1 << 62


def escape_glob(name: str) -> str:
    """Escape glob characters in a file name, since Spark's readers treat paths as patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)


def group_by_layout(
    paths: Iterable[str], get_layout: Callable
) -> dict[str | None, list[str]]:
    """Group file paths by layout, in sorted path order."""
    paths, groups = sorted(paths), defaultdict(list)
    for path, layout in zip(
        paths, files.map_concurrently(get_layout, paths), strict=True
    ):
        groups[layout].append(path)
    return groups


def group_files(
    spark: SparkSession, path: str, get_layout: Callable[[str], str]
) -> list[list[str]]:
    """Return data file glob patterns grouped by layout, or just `path` if there is one layout."""
    if files.is_file(spark, path):
        return [[path]]
    groups = group_by_layout(
        map(unquote, spark.read.text(path).inputFiles()), get_layout
    ).values()
    return (
        [list(map(escape_glob, group)) for group in groups]
        if len(groups) > 1
        else [[path]]
    )


def read_parquet_by_layout(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read one DataFrame per Parquet layout, preserving the folder's partition columns."""
    groups = group_files(spark, path, files.parquet_schema_reader(spark))
    options = {"basePath": path} if len(groups) > 1 else {}
    return [spark.read.options(**options).parquet(*group) for group in groups]


@dataclass(frozen=True)
class Deliveries:
    """An input's declared schema and one DataFrame per layout, using the declared column names."""

    schema: schemas.Schema
    parts: Sequence[DataFrame]

    def require(self, columns: Iterable[str], name: str) -> "Deliveries":
        """Raise `MissingColumnsError`, naming the file, if any file lacks one of the columns."""
        for part in self.parts:
            if not set(columns) <= set(part.columns):
                schemas.require_columns(part, columns, f"{name} in {_first_file(part)}")
        return self

    def rows(self, *, with_layout: bool = False) -> DataFrame:
        """Union all rows in the declared schema, adding `layout_no` if `with_layout` is set.

        If the schema declares `row_no` and a file lacks it, it is generated in read order.
        """
        parts = [schemas.conform(part, self.schema) for part in self.parts]
        if with_layout:
            parts = [
                part.withColumn("layout_no", lit(n)) for n, part in enumerate(parts, 1)
            ]
        union_df = reduce(DataFrame.union, parts)
        has_row_no = ["row_no" in p.columns for p in self.parts]
        if "row_no" not in self.schema or all(has_row_no):
            return union_df
        generated_row_no = (
            monotonically_increasing_id() + _FIRST_GENERATED_ROW_NO * any(has_row_no)
        )
        return union_df.withColumn("row_no", nvl("row_no", generated_row_no))

    def layouts(self) -> DataFrame:
        """Return each declared column's `stored_type` per layout, or null where it is missing."""
        layout_rows = []
        for layout_no, part in enumerate(self.parts, 1):
            layout, stored_types = (
                layout_no,
                len(part.inputFiles()),
                _first_file(part),
            ), dict(part.dtypes)
            layout_rows += [
                (*layout, *field, stored_types.get(field[0]))
                for field in self.schema.items()
            ]
        return create_local_df(self.parts[0].sparkSession, layout_rows, LAYOUT_SCHEMA)


def _first_file(df: DataFrame) -> str:
    return unquote(min(df.inputFiles(), default=""))
