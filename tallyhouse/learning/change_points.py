"""Detect change points in each location's case growth rate."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.analytics.repairs import smooth_daily_cases, observed_cases
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.dates import calendar_window
from tallyhouse.functions.measures import holds
from tallyhouse.operators.daily import (
    get_confirmed_totals,
    estimate_partitions_for_filled_days,
)
from tallyhouse.schema import SERIES_KEY

# On each side of a candidate date, growth is measured between two full weeks this many days apart.
_SPAN_DAYS = 14
# Offset in days from the candidate date to the end of each comparison week.
_WEEK_END_OFFSETS = {
    "earlier_week": -_SPAN_DAYS,
    "week_before": 0,
    "week_after": 6,
    "later_week": 6 + _SPAN_DAYS,
}
_MIN_KNOWN_DAYS = 5
# A week-over-week change of 3x beyond the trend is a level shift rather than a slope change.
_MIN_BREAK = math.log(3)
# Low-count days give unreliable noise estimates, and overdispersion has a floor so that no series is noiseless.
_MIN_CASES_FOR_NOISE = 10
_MIN_OVERDISPERSION = 0.01


def detect_change_points(
    raw_df: DataFrame, min_score: float = 3.5, min_change: float = 0.03
) -> DataFrame:
    """Return one row per series and `change_date`, with the daily growth rates before and after it.

    Cases are first smoothed to remove backlogs and corrections, and only full weeks are compared
    to remove day-of-week effects. A date is reported if the two growth rates differ by at least
    `min_change` and `min_score` standard errors, and no nearby date has a larger difference.
    An abrupt level shift is reported as a `drop` or `surge` instead of the slope changes around it.
    """
    weekly_cases = [F.col(name) for name in _WEEK_END_OFFSETS]
    growth_before = F.log(weekly_cases[1] / weekly_cases[0]) / _SPAN_DAYS
    growth_after = F.log(weekly_cases[3] / weekly_cases[2]) / _SPAN_DAYS
    gap_days = _WEEK_END_OFFSETS["week_after"]
    log_ratio = F.log(weekly_cases[2] / weekly_cases[1])
    level_shift = log_ratio - F.least(
        F.greatest(log_ratio, gap_days * F.least(growth_before, growth_after)),
        gap_days * F.greatest(growth_before, growth_after),
    )
    std_error = F.sqrt(sum(1 / cases + F.col("noise") / 7 for cases in weekly_cases))
    # A backlog longer than a week is distributed evenly, so those days carry no trend information.
    is_long_backlog = holds(F.col("days_spanned") > 7) & (F.col("cases") >= 1)
    cases = F.when(~is_long_backlog, observed_cases())
    totals_df = get_confirmed_totals(
        raw_df, estimate_partitions_for_filled_days(raw_df)
    )
    daily_df = _with_comparison_weeks(
        smooth_daily_cases(totals_df).withColumn("cases", cases)
    )
    candidates_df = daily_df.dropna(subset=[*_WEEK_END_OFFSETS]).select(
        *SERIES_KEY,
        F.col("report_date").alias("change_date"),
        growth_before.alias("growth_before"),
        growth_after.alias("growth_after"),
        F.when(
            F.abs(level_shift) >= F.greatest(F.lit(_MIN_BREAK), min_score * std_error),
            level_shift,
        ).alias("leap"),
        std_error.alias("error"),
    )
    slope_change = F.abs(F.col("growth_after") - F.col("growth_before"))
    magnitude = F.coalesce(F.abs("leap") / gap_days, slope_change)
    score = F.coalesce(F.abs("leap"), slope_change * _SPAN_DAYS) / F.col("error")
    nearby_window = calendar_window(SERIES_KEY, "change_date", -_SPAN_DAYS, _SPAN_DAYS)
    return (
        candidates_df.withColumn("score", score)
        .filter((F.col("score") >= min_score) & (magnitude >= min_change))
        .withColumn(
            "sharpest", F.max(F.struct(magnitude, "change_date")).over(nearby_window)
        )
        .filter("change_date = sharpest.change_date")
        .withColumn("change_kind", _classify_change())
        .drop("sharpest", "leap", "error")
    )


def _series_date_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("report_date")


def _with_comparison_weeks(daily_df: DataFrame) -> DataFrame:
    """Return each day's case totals for the four comparison weeks, with the series' overdispersion as `noise`."""
    week_window = _series_date_window().rowsBetween(-6, 0)
    series_window = _series_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekly_cases = F.when(
        F.count("cases").over(week_window) >= _MIN_KNOWN_DAYS,
        7 * F.avg("cases").over(week_window) + 0.5,
    )
    metrics = {
        name: F.lead("weekly", offset).over(_series_date_window())
        for name, offset in _WEEK_END_OFFSETS.items()
    }
    metrics["noise"] = F.greatest(
        F.avg("excess_variance").over(series_window), F.lit(_MIN_OVERDISPERSION)
    )
    smoothed_df = daily_df.withColumns(
        {"weekly": weekly_cases, "excess_variance": _excess_variance()}
    )
    return smoothed_df.select(*SERIES_KEY, "report_date", *alias_columns(metrics))


def _excess_variance() -> Column:
    """Return a per-day estimate of the variance of ln(cases) in excess of Poisson noise.

    Compares the week-over-week growth of two adjacent days, so trend and day-of-week effects cancel out.
    """
    cases = [F.lag("cases", lag).over(_series_date_window()) for lag in (0, 7, 1, 8)]
    contrast = F.log(cases[0] / cases[1]) - F.log(cases[2] / cases[3])
    poisson_variance = sum(1 / count for count in cases)
    return F.when(
        F.least(*cases) >= _MIN_CASES_FOR_NOISE,
        (contrast * contrast - poisson_variance) / 4,
    )


def _classify_change() -> Column:
    growth_before = F.col("growth_before")
    growth_after = F.col("growth_after")
    return (
        F.when(F.col("leap") < 0, "drop")
        .when(F.col("leap") > 0, "surge")
        .when((growth_before > 0) & (growth_after < 0), "peak")
        .when((growth_before < 0) & (growth_after > 0), "trough")
        .when(growth_after > growth_before, "upturn")
        .otherwise("downturn")
    )
