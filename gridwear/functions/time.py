"""Timezone-naive timestamp helpers, independent of the session time zone and the current date."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, make_dt_interval, nullif, regexp_replace

SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365.25

# Day-first dates capture groups 1 to 4 and ISO dates groups 5 to 7. Any other text matches the last
# alternative and captures nothing, so one replacement both validates the format and reorders it.
_TIMESTAMP_PATTERN = r"""(?sUx) \A (?:
    \s*+
    (?: ([0-9]{1,2}) ([./-]) ([0-9]{1,2}) \2 ((?!0000)[0-9]{4})
      | ((?!0000)[0-9]{4}) - ([0-9]{1,2}) - ([0-9]{1,2}) )
    ( \x20 [0-9]{1,2} : [0-9]{1,2} (?: : [0-9]{1,2} )? )?
    \s*+
  | .* ) \z"""
_ISO_REPLACEMENT = "$4$5-$3$6-$1$7$8"


def parse_timestamp(text: Column) -> Column:
    """Parse D.M.YYYY, D-M-YYYY, D/M/YYYY or YYYY-M-D, with day, minute or second precision.

    Surrounding whitespace is ignored. Other formats and invalid dates or times return null.
    """
    # A failed cast throws and catches an exception internally, so null out malformed text first.
    iso_text = nullif(
        regexp_replace(text, _TIMESTAMP_PATTERN, _ISO_REPLACEMENT), lit("--")
    )
    return iso_text.try_cast("timestamp_ntz")


def timestamp_ntz_lit(value: datetime | date | None) -> Column:
    """Return a `timestamp_ntz` literal. A date is converted to the start of that day."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return make_dt_interval(lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Return elapsed 24-hour days, floored (-1 hour gives -1). `datediff` counts calendar days."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)
