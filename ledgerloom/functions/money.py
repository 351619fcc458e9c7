"""Monetary arithmetic that is deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.zeroifnull(F.sum(amount))


def mean(amount: Column | str) -> Column:
    """Return the double nearest to the exact mean. Spark's avg would limit a decimal mean to six places."""
    total_cents = (F.sum(amount) * 100).cast("double")
    return F.try_divide(total_cents, F.count(amount) * 100)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the exact quotient rounded half away from zero, or null if `denominator` is not positive.

    Integer division avoids the double rounding of round(a / b) on decimals.
    """
    scale_factor = 10**places
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    scaled_ratio = F.call_function(
        "div",
        numerator * (2 * scale_factor) + rounding_offset,
        F.when(denominator > 0, denominator * 2),
    )
    return (scaled_ratio.cast("decimal(19,0)") / scale_factor).cast(
        f"decimal(19,{places})"
    )


def rounded_mean(amount: Column | str, places: int = 2) -> Column:
    """Return the exact mean of the non-null values, rounded half away from zero."""
    return rounded_ratio(F.sum(amount), F.count(amount), places)
