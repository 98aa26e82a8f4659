"""Epidemic spread metrics: incidence, doubling times, growth rates and waves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_window, month_start
from tallyhouse.functions.measures import (
    clamp_non_negative,
    latest_non_null,
    sum_or_zero,
)
from tallyhouse.functions.sequences import places_of_last_half
from tallyhouse.operators.daily import (
    collect_confirmed_histories,
    aggregate_daily_cases,
    with_missing_days,
)
from tallyhouse.schema import DATASETS, SERIES_KEY, TOTALS


def compute_incidence(raw: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute each series' new cases over the trailing seven calendar days, and the rate per 100,000 residents."""
    trailing_window = calendar_window(SERIES_KEY, "report_date", -6, 0)
    daily = aggregate_daily_cases(raw).select(
        *SERIES_KEY,
        "report_date",
        F.sum("new_confirmed").over(trailing_window).alias("cases_7day"),
        F.count("*").over(trailing_window).cast("int").alias("days_reported"),
    )
    per_100k = 100_000 * F.col("cases_7day") / F.col("population")
    return daily.join(
        _deduplicate_populations(populations), [*SERIES_KEY], "left"
    ).withColumn("per_100k", per_100k)


def compute_country_burden(raw: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute each country's cumulative cases and deaths per 100,000 residents from its series' latest non-null totals.

    Only series with a known population (`covered_series`) contribute to the numerator and denominator.
    """
    latest_totals = raw.groupBy(*SERIES_KEY).agg(
        *(latest_non_null(name).alias(name) for name in TOTALS)
    )
    has_population = F.col("population").isNotNull()
    total_population = F.sum("population")
    rates = (
        (
            sum_or_zero(F.when(has_population, F.col(name)))
            / total_population
            * 100_000
        ).alias(f"{dataset}_per_100k")
        for dataset, name in zip(DATASETS, TOTALS)
    )
    by_country = latest_totals.join(
        _deduplicate_populations(populations), [*SERIES_KEY], "left"
    ).groupBy("country_region")
    return by_country.agg(
        F.count("*").alias("series_count"),
        F.count_if(has_population).alias("covered_series"),
        total_population.alias("population"),
        *rates,
    )


def compute_doubling_times(raw: DataFrame) -> DataFrame:
    """Compute the days since the 100th case and the doubling time for each day with at least 100 cumulative cases."""
    hundredth_case_index = (
        F.array_position(F.transform("counts", lambda count: count >= 100), True).cast(
            "int"
        )
        - 1
    )
    daily_rows = F.arrays_zip(
        "dates",
        "counts",
        F.array_repeat(F.get("dates", hundredth_case_index), F.size("dates")),
        F.transform(
            places_of_last_half(F.col("counts")), lambda index: F.get("dates", index)
        ),
    )
    return (
        collect_confirmed_histories(raw)
        .select(
            *SERIES_KEY,
            F.inline(daily_rows).alias(
                "report_date", "cumulative_confirmed", "hundredth_on", "half_on"
            ),
        )
        .filter("cumulative_confirmed >= 100")
        .withColumn("days_since_100", F.date_diff("report_date", "hundredth_on"))
        .withColumn("doubling_days", F.date_diff("report_date", "half_on"))
        .drop("hundredth_on", "half_on")
    )


def fit_monthly_growth(raw: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit an exponential trend to new cases per series and month, using linear regression on ln(1 + cases)."""
    x = F.dayofmonth("report_date") - 1
    y = F.log1p(clamp_non_negative("new_confirmed"))
    monthly = (
        aggregate_daily_cases(raw)
        .groupBy(*SERIES_KEY, month_start("report_date").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("days_used"),
            F.exp(F.regr_intercept(y, x)).alias("start_level"),
            F.exp(F.regr_slope(y, x)).alias("daily_growth_factor"),
        )
    )
    return monthly.filter(F.col("days_used") >= min_days)


def detect_waves(raw: DataFrame, min_days: int = 14) -> DataFrame:
    """Find runs of at least `min_days` consecutive days when a country's rolling 7-day case sum exceeds its mean."""
    country_window = Window.partitionBy("country_region")
    date_window = country_window.orderBy("report_date")
    daily = (
        with_missing_days(
            aggregate_daily_cases(raw, ["country_region"]), ["country_region"]
        )
        .withColumn(
            "cases", F.when(F.col("is_added"), 0).otherwise(F.col("new_confirmed"))
        )
        .withColumn("level", F.sum("cases").over(date_window.rowsBetween(-6, 0)))
        .withColumn(
            "threshold", clamp_non_negative(F.avg("level").over(country_window))
        )
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    above_threshold = daily.filter("level > threshold").withColumn(
        "run", F.date_sub("report_date", F.row_number().over(date_window))
    )
    runs = above_threshold.groupBy("country_region", "run").agg(
        F.min("report_date").alias("start_date"),
        F.max("report_date").alias("end_date"),
        F.min_by("report_date", F.struct(-F.col("level"), "report_date")).alias(
            "peak_date"
        ),
        F.max("level").alias("peak_level"),
        F.sum("cases").alias("wave_cases"),
    )
    return runs.filter(F.date_diff("end_date", "start_date") + 1 >= min_days).drop(
        "run"
    )


def _deduplicate_populations(populations: DataFrame) -> DataFrame:
    """Return the maximum population per series, ignoring rows without a positive population."""
    return (
        populations.filter("population > 0")
        .groupBy(*SERIES_KEY)
        .agg(F.max("population").alias("population"))
    )
