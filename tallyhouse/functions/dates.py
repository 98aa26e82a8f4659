"""Date and time helpers that are independent of the session time zone."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def date_array(dates: Iterable[date]) -> Column:
    """Build a date array literal. Uses one SQL expression, since a JVM call per date is slow for wide headers."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"array({literals})").cast("array<date>")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing `day`."""
    return F.trunc(day, "month")


def hour_start(instant: Column | str) -> Column:
    """Truncate a `timestamp_ntz` to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return F.to_date(instant).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(instant)
    )


def hours_since_epoch(instant: Column | str) -> Column:
    """Return the number of whole hours from the Unix epoch to a `timestamp_ntz`."""
    return F.unix_date(F.to_date(instant)).cast("bigint") * 24 + F.hour(instant)


def max_date_subquery(df: DataFrame, date_col: str = "obs_date") -> Column:
    """Return the maximum date in `df` as a scalar subquery."""
    return df.agg(F.max(date_col)).scalar()


def calendar_window(
    partition_cols: Sequence[str], day: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Build a range window between two calendar-day offsets from the current row. Negative offsets look back."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(F.unix_date(day))
        .rangeBetween(start_offset, end_offset)
    )
