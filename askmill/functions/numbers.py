"""Column expressions for counts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count, such as one from an outer join, with 0."""
    return F.coalesce(count, F.lit(0).cast("bigint"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts without rounding, returning null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def descending_by_ratio(numerator: str, denominator: str) -> list[Column]:
    """Return descending sort keys that order count ratios exactly, even where doubles would tie.

    The keys are the leading base-2^62 digits of the quotient, computed by long division.
    """
    dividend = F.col(numerator).cast("decimal(38, 0)")
    divisor = F.col(denominator).cast("decimal(19, 0)")
    sort_keys = []
    for _ in range(3):
        sort_keys.append(F.call_function("div", dividend, divisor).desc())
        dividend = (dividend % divisor) * 2**62
    return sort_keys
