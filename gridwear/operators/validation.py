"""Declarative data quality checks, reported as one row per check."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from gridwear.functions.numbers import double_lit
from gridwear.functions.time import timestamp_ntz_lit
from gridwear.operators.reshaping import explode_records

MAX_EXAMPLES = 10


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule on one column.

    `violations` is an aggregate expression that counts violations. `offends` is an optional row
    predicate used to sample invalid values for the report.
    """

    name: str
    column: str
    violations: Column
    offends: Column | None = None


def column_exists(column: str) -> Check:
    """Check that the column exists."""
    return Check("required", column, lit(0))


def not_null(column: str) -> Check:
    """Check that the column has no nulls."""
    return Check("not_null", column, count_if(isnull(column)))


def unique(column: str) -> Check:
    """Check for duplicates, treating nulls as equal. Each repeat counts as one violation."""
    return Check("unique", column, count("*") - count_distinct(struct(column)))


def not_constant(column: str) -> Check:
    """Check that the column has at least two distinct non-null values."""
    return Check("varies", column, F.min(column).eqNullSafe(F.max(column)).cast("int"))


def _count_out_of_range(column: str, low: Column, high: Column) -> Column:
    return count_if((col(column) < low) | (col(column) > high))


def date_range(
    column: str, earliest: date | None = None, latest: date | None = None
) -> Check:
    """Check that timestamps are within the inclusive bounds. Nulls pass."""
    return Check(
        "date_range",
        column,
        _count_out_of_range(
            column, timestamp_ntz_lit(earliest), timestamp_ntz_lit(latest)
        ),
    )


def numeric_range(
    column: str, low: float | None = None, high: float | None = None
) -> Check:
    """Check that numeric values are within the inclusive bounds. Nulls pass."""
    return Check(
        "numeric_range",
        column,
        _count_out_of_range(column, double_lit(low), double_lit(high)),
    )


def accepted_values(column: str, allowed: Collection) -> Check:
    """Check that every value is in `allowed`. Nulls pass."""
    is_invalid = ~col(column).isin(*allowed)
    return Check("domain", column, count_if(is_invalid), is_invalid)


def build_register_checks(
    earliest: date = date(1950, 1, 1), latest: date = date(2025, 12, 1)
) -> list[Check]:
    """Return the default checks for a parsed asset register, given installation date bounds."""
    return [
        *map(not_null, ("asset_id", "asset_type", "installed_at")),
        unique("asset_id"),
        date_range("installed_at", earliest, latest),
        numeric_range("latitude", -90, 90),
        numeric_range("customers", low=0),
        numeric_range("maintenance_count", low=0),
        numeric_range("days_since_maintenance", low=0),
        accepted_values("voltage_class", ("AG", "OG", "YG")),
    ]


def _sample_invalid_values(df: DataFrame, check: Check) -> Column:
    invalid_values = df.filter(check.offends).select(
        col(check.column).cast("string").alias("value")
    )
    sample = invalid_values.distinct().orderBy("value").limit(MAX_EXAMPLES)
    concatenated = array_join(sort_array(collect_list("value")), "|")
    return sample.agg(when(count("*") > 0, concatenated)).scalar()


def validate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in one aggregation. A check on a missing column fails; its counts are null."""
    existing_cols = set(df.columns)

    def build_count_exprs(check: Check) -> dict[str, Column]:
        if check.column not in existing_cols:
            return dict.fromkeys(("violations", "null_count"), lit(None).cast("long"))
        null_count = count_if(isnull(check.column))
        return {"violations": check.violations.cast("long"), "null_count": null_count}

    results = df.agg(
        explode_records(
            {
                "position": position,
                "check_name": c.name,
                "column_name": c.column,
                **build_count_exprs(c),
            }
            for position, c in enumerate(checks)
        )
    )
    examples = [
        when(col("position") == position, _sample_invalid_values(df, check))
        for position, check in enumerate(checks)
        if check.column in existing_cols and check.offends is not None
    ]
    return results.withColumns(
        {
            "passed": col("violations").eqNullSafe(0),
            "examples": coalesce(*examples, lit(None).cast("string")),
        }
    ).drop("position")
