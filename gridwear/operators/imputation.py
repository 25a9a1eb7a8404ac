"""Numeric feature preprocessing: impute nulls, clip extreme values and drop constant columns."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnull, lit
from pyspark.sql.types import NumericType

from gridwear.functions.numbers import clip, double_lit, finite_or_null
from gridwear.operators.quantiles import median

MAX_ABS_VALUE = 1e9


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the DataFrame's numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def impute(df: DataFrame, strategies: Mapping[str, str | float]) -> DataFrame:
    """Fill nulls in each given column with its "median", its "mean" or a constant.

    The median or mean of an all-null column defaults to 0. Columns missing from `df` are skipped.
    Adds `filled_count`, the number of imputed values in each row.
    """

    def compute_fill_value(name: str, strategy: str | float) -> float | None:
        if strategy == "median":
            return median(df, col(name))
        if strategy == "mean":
            return df.agg(avg(name)).first()[0]
        return float(strategy)

    applicable = {
        name: strategy for name, strategy in strategies.items() if name in df.columns
    }
    imputed_columns = {
        name: coalesce(name, double_lit(compute_fill_value(name, strategy) or 0))
        for name, strategy in applicable.items()
    }
    null_count = sum((isnull(name).cast("int") for name in applicable), lit(0))
    return df.withColumn("filled_count", null_count).withColumns(imputed_columns)


def sanitize_numeric(value: Column) -> Column:
    """Cast to a solver-safe double, clipped to ±1e9, with null and non-finite values as 0."""
    return coalesce(
        clip(finite_or_null(value.cast("double")), -MAX_ABS_VALUE, MAX_ABS_VALUE),
        lit(0.0),
    )


def drop_constant_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop numeric columns whose non-null values are all equal, except those in `keep`."""
    candidates = [name for name in get_numeric_columns(df) if name not in keep]
    if not candidates:
        return df
    constant_flags = df.agg(
        *(F.min(name) == F.max(name) for name in candidates)
    ).first()
    return df.drop(
        *(
            name
            for name, is_constant in zip(candidates, constant_flags, strict=True)
            if is_constant
        )
    )
