"""Null-preserving numeric expressions: clipping, binning, rescaling and Poisson tails."""

import math
from collections.abc import Mapping
from itertools import accumulate, chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    exp,
    greatest,
    least,
    lit,
    try_element_at,
    when,
)


def double_lit(value: float | None) -> Column:
    """Return a literal of type double, even when the value is null."""
    return lit(value).cast("double")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark sorts NaN above infinity, so one check works."""
    return when(F.abs(value) < math.inf, value)


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip a value to a range. Unlike `greatest` and `least`, this preserves nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def rescale(value: Column, low: float | None, high: float | None) -> Column:
    """Min-max scale `low` to 1 and `high` to 100. If they are equal, non-null values map to 1."""
    if low == high:
        return when(value.isNotNull(), 1.0)
    return 1 + 99 * ((value - low) / (high - low))


def bin_by_lower_bounds(value: Column, lower_bounds: Mapping, default=None) -> Column:
    """Return the first label with bound <= value, or `default` for null and unmatched values."""
    cases = [
        when(value >= double_lit(bound), label) for label, bound in lower_bounds.items()
    ]
    return coalesce(*cases, lit(default))


def bin_by_upper_bounds(
    value: Column, upper_bounds: Mapping, overflow_label, null_label=None
) -> Column:
    """Return the first label with bound >= value, else `overflow_label`. Null gets `null_label`."""
    cases = [
        when(value <= double_lit(bound), label) for label, bound in upper_bounds.items()
    ]
    return coalesce(*cases, when(value.isNotNull(), overflow_label), lit(null_label))


def map_lookup(key: Column, mapping: Mapping, default=None) -> Column:
    """Look up a key in a small static mapping, falling back to `default` (a value or a column)."""
    if not mapping:
        return lit(default)
    map_col = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(try_element_at(map_col, key), lit(default))


def poisson_upper_tail(mean: Column, count: int) -> Column:
    """Return P(X >= count) for a Poisson variable with a per-row mean."""
    partial_sum = sum(
        (F.pow(mean, k) / math.factorial(k) for k in range(1, count)), lit(1.0)
    )
    return 1 - exp(-mean) * partial_sum


def poisson_p_value(count: Column, mean: float, decimals: int = 9) -> Column:
    """Return P(X >= count) for a Poisson variable with a constant mean, to `decimals` places."""
    cutoff = int(mean + 12 * math.sqrt(mean) + 30)
    pmf = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(cutoff)
    ]
    tail_probs = [
        round(tail, decimals) for tail in accumulate(reversed(pmf), initial=0.0)
    ]
    return lit(tail_probs[::-1])[clip(count, 0, cutoff).cast("int")]
