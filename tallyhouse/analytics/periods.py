"""Weekly and monthly situation reports. Each first aggregates the raw rows by series or country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.dates import calendar_window, month_start, week_start
from tallyhouse.functions.measures import (
    latest_non_null,
    coalesce_zero,
    ratio,
    sum_or_zero,
)
from tallyhouse.operators.daily import aggregate_daily_cases
from tallyhouse.operators.ordering import top_n_per_group, with_histogram_rank
from tallyhouse.schema import INCREMENTS, SERIES_KEY
from tallyhouse.sources.scratch import checkpoint


def aggregate_country_weekly(raw: DataFrame) -> DataFrame:
    """Sum new cases and deaths by country and week, with week-over-week case growth and global rank."""
    weekday_bitmask = F.bit_or(F.expr("shiftleft(1, weekday(obs_date))"))
    metrics = (
        F.bit_count(weekday_bitmask).alias("days_reported"),
        *(sum_or_zero(name).alias(name) for name in INCREMENTS),
    )
    weekly = checkpoint(raw.groupBy("country_region", _week()).agg(*metrics))
    prev_week_cases = F.sum("new_confirmed").over(
        calendar_window(["country_region"], "week_start", -7, -7)
    )
    ranked = with_histogram_rank(weekly, ["week_start"], "new_confirmed", "week_rank")
    return ranked.select(
        *weekly.columns,
        ratio(F.col("new_confirmed"), prev_week_cases).alias("growth_ratio"),
        "week_rank"
    )


def get_top_provinces(raw: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` provinces by new cases per country and week, with their share of the country total."""
    group_keys = ["country_region", "week_start"]
    weekly = raw.groupBy(*SERIES_KEY, _week()).agg(
        F.sum("new_confirmed").alias("new_confirmed")
    )
    weekly = checkpoint(weekly.filter("new_confirmed > 0"))
    top_provinces = top_n_per_group(
        weekly,
        group_keys,
        [F.desc("new_confirmed"), "province_state"],
        count,
        "rank_no",
    )
    country_totals = weekly.groupBy(*group_keys).agg(
        F.sum("new_confirmed").alias("country_cases")
    )
    share = (F.col("new_confirmed") / F.col("country_cases")).alias("country_share")
    return top_provinces.join(country_totals, group_keys).select(
        *group_keys, "rank_no", "province_state", "new_confirmed", share
    )


def build_monthly_rollup(raw: DataFrame) -> DataFrame:
    """Roll up monthly increments and closing totals to province, country and world level.

    Cumulative totals are summed across series, never across days.
    """
    metrics = {
        **{name: sum_or_zero(name) for name in INCREMENTS},
        "closing_confirmed": coalesce_zero(latest_non_null("cumulative_confirmed")),
        "series_count": F.lit(1),
    }
    monthly = raw.groupBy(
        month_start("obs_date").alias("month_start"), *SERIES_KEY
    ).agg(*alias_columns(metrics))
    grouping_sets = [
        ["month_start", *SERIES_KEY],
        ["month_start", "country_region"],
        ["month_start"],
    ]
    geo_level = (
        F.when(F.grouping("country_region") == 1, "world")
        .when(F.grouping("province_state") == 1, "country")
        .otherwise("province")
    )
    rollup = monthly.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        geo_level.alias("geo_level"), *(F.sum(name).alias(name) for name in metrics)
    )
    return rollup.select("geo_level", *grouping_sets[0], *metrics)


def compute_weekday_effects(raw: DataFrame) -> DataFrame:
    """Compute mean new cases by country and weekday, and the ratio to the country's overall daily mean."""
    weekday_totals = (
        aggregate_daily_cases(raw, ["country_region"])
        .groupBy("country_region", (F.weekday("report_date") + 1).alias("weekday_no"))
        .agg(
            F.count("*").alias("day_count"),
            F.count_if(F.col("new_confirmed") == 0).alias("zero_days"),
            F.sum("new_confirmed").alias("cases"),
        )
    )
    country_window = Window.partitionBy("country_region")
    mean = F.col("cases") / F.col("day_count")
    overall_mean = F.sum("cases").over(country_window) / F.sum("day_count").over(
        country_window
    )
    return weekday_totals.withColumns(
        {"mean_new_confirmed": mean, "weekday_factor": ratio(mean, overall_mean)}
    ).drop("cases")


def _week() -> Column:
    return week_start("obs_date").alias("week_start")
