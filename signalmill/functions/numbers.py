"""Numeric expressions that tolerate nulls, non-finite values and division by zero."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) <= sys.float_info.max, number)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def ratio_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return F.when(as_column(denominator) > 0, F.try_divide(numerator, denominator))


def rank_key(value: Column | str, decimals: int) -> Column:
    """Return a rounded sort key so that values differing only by floating-point noise tie."""
    return F.rint(as_column(value) * 10**decimals)


def bucket_above(
    value: Column | str, lower_bounds: Mapping[str, float], default: str | None = None
) -> Column:
    """Return the label of the first bucket where ``value`` > its lower bound, or ``default`` if none match."""
    cases = (
        F.when(as_column(value) > bound, label) for label, bound in lower_bounds.items()
    )
    return F.coalesce(*cases, F.lit(default))


def bucket_at_least(
    value: Column | str, lower_bounds: Mapping[str, float], default: str | None = None
) -> Column:
    """Return the label of the first bucket where ``value`` >= its lower bound, or ``default`` if none match."""
    cases = (
        F.when(as_column(value) >= bound, label)
        for label, bound in lower_bounds.items()
    )
    return F.coalesce(*cases, F.lit(default))


def bucket_at_most(
    value: Column | str, upper_bounds: Mapping[str, float], default: str | None = None
) -> Column:
    """Return the label of the first bucket where ``value`` <= its upper bound, or ``default`` if none match."""
    cases = (
        F.when(as_column(value) <= F.lit(bound), label)
        for label, bound in upper_bounds.items()
    )
    return F.coalesce(*cases, F.lit(default))
