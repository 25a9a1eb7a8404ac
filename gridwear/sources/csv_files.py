"""Reading and writing spreadsheet-compatible CSV that round-trips losslessly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridwear.sources.schemas import Schema, to_ddl

BYTE_ORDER_MARK = "\ufeff"

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new folder of CSV files, each starting with a byte-order mark and a header."""
    first_column = next(name for name in df.columns if name not in partition_by)
    bom_df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    bom_df.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    # Spark substitutes the null marker for unquoted empty fields, then matches it in all fields.
    # With the default marker, quoted empty strings would also be read as null.
    null_marker = uuid.uuid4().hex
    reader = spark.read.schema(to_ddl(schema)).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=null_marker, mode="FAILFAST")
