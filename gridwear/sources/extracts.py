"""Parsing of CSV extracts from regional offices, where each file has its own header.

The input has one row per line: `file_id`, `line_no`, `extract_kind` ("faults" or "register") and
`line_text`. Each header is mapped to the positions of the requested fields and joined to its
file's lines, so a large file can be parsed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    nullif,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
)

from gridwear.functions.csv_line import split_fields, unquote
from gridwear.functions.text import empty_to_null, normalize_header, strip
from gridwear.operators.cleaning import parse_columns
from gridwear.operators.joins import join_lookup
from gridwear.sources import schemas
from gridwear.sources.csv_files import BYTE_ORDER_MARK

LINE_KEY = ["file_id", "line_no"]

FAULT_FIELDS = (
    *schemas.REQUIRED_IN_FAULTS,
    "customers",
    "city",
    "district",
    "brand",
    "voltage_text",
)
REGISTER_FIELDS = (
    *schemas.REQUIRED_IN_REGISTER,
    "maintenance_count",
    "first_maintenance_at",
    "last_maintenance_at",
    "last_maintenance_type",
    "brand",
    "kva",
    "voltage_text",
    "voltage_class",
    "work_order_types",
    "days_since_maintenance",
)


def _field_position(field: str) -> Column:
    """Return the 1-based position of the field's first match in the header, or null if missing."""

    def find_position(header: str) -> Column:
        return nullif(array_position("names", header), lit(0)).cast("int")

    position = find_position(schemas.SOURCE_HEADERS[field])
    if field != "asset_id":
        return position
    is_register = col("extract_kind") == "register"
    return coalesce(
        position, when(is_register, find_position(schemas.REGISTER_ID_HEADER))
    )


def _missing_required_columns(required: Sequence[str]) -> Column:
    missing_headers = [
        when(_field_position(name).isNull(), schemas.SOURCE_HEADERS[name])
        for name in required
    ]
    return concat_ws("|", *missing_headers)


def _parse_headers(lines: DataFrame) -> DataFrame:
    first_lines_df = lines.groupBy("file_id").agg(
        F.min("line_no").alias("line_no"), (count("*") - 1).alias("data_lines")
    )
    header_text = empty_to_null(
        regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", "")
    )
    header_names = transform(
        split_fields(header_text), lambda field: strip(unquote(field))
    )
    missing_required = when(
        col("extract_kind") == "faults",
        _missing_required_columns(schemas.REQUIRED_IN_FAULTS),
    )
    # Nearly all lines come after the highest header line number; filter them out before the
    # join to avoid shuffling them.
    max_header_line_no = first_lines_df.agg(F.max("line_no")).scalar()
    return (
        lines.filter(col("line_no") <= max_header_line_no)
        .join(first_lines_df, LINE_KEY)
        .withColumn("names", coalesce(header_names, array()))
        .withColumn(
            "missing_required",
            missing_required.otherwise(
                _missing_required_columns(schemas.REQUIRED_IN_REGISTER)
            ),
        )
        .withColumn("accepted", col("missing_required") == "")
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its normalised header and any missing required columns."""
    return _parse_headers(lines).select(
        "file_id",
        "extract_kind",
        size("names").alias("column_count"),
        array_join(transform("names", normalize_header), "|").alias(
            "normalized_headers"
        ),
        "missing_required",
        "accepted",
        "data_lines",
    )


def split_lines(
    lines: DataFrame, extract_kind: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per data line of the `extract_kind` files, with its status, text and `fields`.

    The status is "file_rejected" if the header lacks a required column, "malformed" if the line
    is not valid CSV with as many fields as the header, and "loaded" otherwise. Field values are
    null unless the line is loaded.
    """
    layouts_df = (
        _parse_headers(lines)
        .filter(col("extract_kind") == extract_kind)
        .select(
            "file_id",
            "accepted",
            col("line_no").alias("header_line"),
            size("names").alias("column_count"),
            array(*map(_field_position, fields)).alias("positions"),
        )
    )
    status = (
        when(~col("accepted"), "file_rejected")
        .when(array_size("fields") == col("column_count"), "loaded")
        .otherwise("malformed")
    )

    def extract_value(index: int) -> Column:
        field = try_element_at("fields", col("positions")[index])
        return when(col("status") == "loaded", empty_to_null(unquote(field)))

    return (
        join_lookup(lines, layouts_df, ["file_id"], "inner")
        .filter(col("line_no") != col("header_line"))
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("status", status)
        .select(
            *LINE_KEY,
            "status",
            "line_text",
            *(extract_value(index).alias(name) for index, name in enumerate(fields)),
        )
    )


def parse_fault_lines(lines: DataFrame) -> DataFrame:
    """Parse all fault extracts into a common schema, leaving field values as strings."""
    return split_lines(lines, "faults", FAULT_FIELDS)


def parse_register_lines(lines: DataFrame) -> DataFrame:
    """Parse all register extracts into a common schema, converting ids, dates and numbers."""
    return parse_columns(split_lines(lines, "register", REGISTER_FIELDS))
