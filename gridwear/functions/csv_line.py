"""Strict RFC 4180 parsing of a single CSV line.

`from_csv` needs one schema for all rows and silently repairs stray quotes. Each input file has its
own header, and malformed lines must be detected rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, replace, when

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if it is not valid CSV."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_fields` field and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
