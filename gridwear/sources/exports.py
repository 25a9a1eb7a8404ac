"""CSV exports at a stable path, for consumers that are unaware of warehouse versioning.

Export files have fixed names and are overwritten by each new export. Files are never deleted:
stale ones are truncated to their header. The manifest is empty while files are being replaced,
and lists them once the export is complete.
"""

import csv
import io
import json
import posixpath
import re
from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridwear.sources import csv_files, files

MANIFEST = "_MANIFEST"

_PUBLISHED_NAME = re.compile(r"([^/]+=[^/]*/)*part-\d{6}\.csv")


def _format_header_line(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return csv_files.BYTE_ORDER_MARK + buffer.getvalue()


def _assign_published_names(part_files: Sequence[str]) -> dict[str, str]:
    """Map fixed file names to Spark's part files, numbered sequentially within each partition."""
    published, counts = {}, Counter()
    for part_file in sorted(part_files, key=lambda name: (len(name), name)):
        partition_dir = posixpath.dirname(part_file)
        published[
            posixpath.join(partition_dir, f"part-{counts[partition_dir]:06d}.csv")
        ] = part_file
        counts[partition_dir] += 1
    return published


def publish(
    df: DataFrame, folder: str, staging_root: str, partition_by: Sequence[str] = ()
) -> None:
    """Replace the export in `folder`, staging it under `staging_root` on the same file system.

    The previous export is untouched until all rows have been written. The files are then moved
    concurrently, because object stores implement a rename as a copy.
    """
    spark = df.sparkSession
    with files.temporary_folder(spark, staging_root) as staging_dir:
        csv_files.write_csv(df, staging_dir, partition_by)
        part_files = [
            name
            for name in files.list_files_recursively(spark, staging_dir)
            if name.endswith(".csv")
        ]
        files.write_text(spark, f"{folder}/{MANIFEST}", "")
        published = _assign_published_names(part_files)
        moves = {
            f"{folder}/{name}": f"{staging_dir}/{part_file}"
            for name, part_file in published.items()
        }
        files.map_concurrently(
            partial(files.replace_file_atomically, spark), moves, moves.values()
        )
    header = _format_header_line(
        [name for name in df.columns if name not in partition_by]
    )
    stale_files = set(
        filter(_PUBLISHED_NAME.fullmatch, files.list_files_recursively(spark, folder))
    ) - {*published}
    files.map_concurrently(
        lambda name: files.write_text(spark, f"{folder}/{name}", header), stale_files
    )
    files.write_text(spark, f"{folder}/{MANIFEST}", json.dumps(list(published)))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a fully published export."""
    manifest_path = f"{folder}/{MANIFEST}"
    return (
        files.exists(spark, manifest_path)
        and files.count_and_size(spark, manifest_path)[1] > 0
    )
