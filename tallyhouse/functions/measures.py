"""Aggregates and rates with the null handling shared by all reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fits any sum of bigints, with headroom for scaling within Spark's 38-digit precision limit.
_EXACT_DECIMAL_TYPE = "decimal(29,0)"
# Up to this limit, every step of a rate calculation is exact in bigints and doubles, which are much faster than decimals.
_SMALL_VALUE_LIMIT = 1 << 34
# Exceeds the difference between any two bigints.
_BIGINT_SPAN = Decimal(1 << 64)
_MIN_DAY_SENTINEL = -(1 << 31)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value))


def latest_non_null(column: str, date_col: str = "obs_date") -> Column:
    """Aggregate: return the latest non-null value, breaking date ties by the largest value.

    The date and integer value are packed into one exact sort key, since comparing structs makes Spark sort all input rows.
    """
    sort_key = F.coalesce(F.unix_date(date_col), F.lit(_MIN_DAY_SENTINEL)) * F.lit(
        _BIGINT_SPAN
    ) + F.col(column)
    return F.max_by(column, sort_key)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two integers as a percentage to 3 decimal places, or null unless `denominator` is positive.

    Rounds half away from zero. Uses integer division because floating-point error can
    shift an exact tie and round it in the wrong direction.
    """

    def compute_thousandths(data_type: str) -> Column:
        divisor = F.when(denominator > 0, denominator.cast(data_type))
        dividend = numerator.cast(data_type) * 200_000 + F.when(
            numerator < 0, -divisor
        ).otherwise(divisor)
        return ((dividend - dividend % (divisor * 2)) / (divisor * 2)).cast("double")

    is_small = numerator.between(-_SMALL_VALUE_LIMIT, _SMALL_VALUE_LIMIT) & (
        denominator <= _SMALL_VALUE_LIMIT
    )
    return (
        F.when(is_small, compute_thousandths("bigint")).otherwise(
            compute_thousandths(_EXACT_DECIMAL_TYPE)
        )
        / 1000
    )


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty. Averages the middle two values for even lengths."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
