"""Cleaning of manually entered ids, asset types, numbers and nameplate text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
)

from gridwear.functions.numbers import finite_or_null

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The Turkish words for "faults" and "fault", which the fault log appends to an asset's type.
TYPE_SUFFIXES = (" Arızaları", " Ariza")

_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def strip(text: Column) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that `trim` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def is_not_blank(text: Column) -> Column:
    """Return whether a string contains a non-whitespace character."""
    return text.rlike(r"(?U)\S")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_id(raw_id: Column) -> Column:
    """Normalize an id for use as a join key: trimmed, lowercased, and null if blank."""
    text = strip(raw_id.cast("string"))
    # A JVM with a Turkish locale lowercases these two letters differently, so replace them first.
    for letter in "Iİ":
        text = replace(text, lit(letter), lit(letter.lower()))
    return empty_to_null(lower(text))


def normalize_header(name: Column) -> Column:
    """Trim a column name and replace each inner run of whitespace with an underscore."""
    return regexp_replace(strip(name), r"(?U)\s+", "_")


def clean_asset_type(raw_type: Column) -> Column:
    """Remove padding and fault suffixes from an asset type. Return null if nothing is left."""
    text = strip(raw_type)
    for suffix in TYPE_SUFFIXES:
        text = replace(text, lit(suffix))
    return empty_to_null(strip(text))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional padding, sign, point and exponent; null if invalid.

    A plain cast would also accept "NaN", "1d" and hexadecimal notation.
    """
    return empty_to_null(regexp_extract(text, _NUMBER_PATTERN, 1)).cast("double")


def parse_voltage_lenient(text: Column) -> Column:
    """Extract the first number from a voltage string, ignoring the unit: "34,5 kV" gives 34."""
    return regexp_substr(text, lit(r"[0-9]+(?:\.[0-9]+)?")).try_cast("double")


def parse_voltage_strict(text: Column) -> Column:
    """Parse a single number, optionally marked "kV", as kilovolts; null if invalid."""
    return finite_or_null(parse_number(replace(text, lit("kV"))))
