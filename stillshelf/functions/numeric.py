"""Numeric expressions with explicit handling of missing values, division by zero and rounding."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    log1p,
    nanvl,
    pmod,
    rint,
    try_divide,
    when,
)

_BIGINT_LIMIT = 2.0**63


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale the double, round half to even and scale back, matching NumPy.

    Spark's ``bround`` rounds the decimal representation instead, so its results differ near ties.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, rounding the exact quotient half to even. The divisor must be positive."""
    remainder = pmod(dividend, divisor)
    quotient = call_function("div", dividend - remainder, divisor)
    midpoint_delta = remainder * 2 - divisor
    should_round_up = (midpoint_delta > 0) | (
        (midpoint_delta == 0) & (quotient % 2 != 0)
    )
    return quotient + should_round_up.cast("bigint")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 when the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(
    value: Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clamp a value to the optional bounds. Null and NaN return null rather than a bound."""
    clipped = value
    if lower is not None:
        clipped = greatest(clipped, lit(lower))
    if upper is not None:
        clipped = least(clipped, lit(upper))
    return when(value.isNotNull() & ~isnan(value), clipped)


def log_scale(value: Column) -> Column:
    """Return ``ln(1 + value)``, treating negative, null and NaN values as 0."""
    zero = lit(0.0)
    return log1p(greatest(nanvl(value, zero), zero))


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a double toward zero, returning null for NaN or on bigint overflow."""
    return when(
        (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT), value.try_cast("bigint")
    )
