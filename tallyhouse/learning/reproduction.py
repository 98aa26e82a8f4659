"""Estimate each country's daily reproduction number with the renewal method of Cori, Ferguson, Fraser and Cauchemez (2013)."""

import math
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.repairs import smooth_daily_cases, observed_cases
from tallyhouse.functions.measures import clamp_non_negative, ratio, sum_or_zero
from tallyhouse.operators.daily import (
    aggregate_daily_totals,
    estimate_partitions_for_filled_days,
    with_missing_days,
)
from tallyhouse.operators.reports import get_latest_reports
from tallyhouse.schema import SERIES_KEY, SERIES_DAY_KEY


@dataclass(frozen=True)
class ReproductionParams:
    """Epidemiological assumptions and estimator settings. Durations are in days."""

    serial_interval_mean: float = 4.7
    serial_interval_deviation: float = 2.9
    longest_serial_interval: int = 14
    infection_to_report: int = 7
    window: int = 7
    min_window_cases: float = 12
    prior_shape: float = 1.0
    prior_rate: float = 0.2
    # Squared coefficient of variation of a daily report, in excess of Poisson noise.
    overdispersion: float = 0.02
    credibility: float = 0.95

    def serial_weights(self) -> list[float]:
        """Return the serial interval distribution for lags of 1, 2, ... days, discretized from a gamma density."""
        shape = (self.serial_interval_mean / self.serial_interval_deviation) ** 2
        rate = shape / self.serial_interval_mean
        density = [
            day ** (shape - 1) * math.exp(-rate * day)
            for day in range(1, self.longest_serial_interval + 1)
        ]
        return [value / sum(density) for value in density]


def estimate_reproduction_numbers(
    raw_df: DataFrame,
    reports_df: DataFrame,
    params: ReproductionParams = ReproductionParams(),
) -> DataFrame:
    """Estimate `r_mean` and its credible interval per country and day, over the window ending on that day.

    Restated totals override loaded totals, backlogs are redistributed over the days they accumulated, and
    corrections are excluded. A total reported unchanged for over a week counts as zero cases. When only
    some provinces have reported, their cases are divided by `coverage`, their share of cases when the
    others last reported, and the interval is based on observed cases only.
    Days with insufficient history, or too few cases in or before the window, are omitted.
    """
    country_window = Window.partitionBy("country_region").orderBy("report_date")
    trailing_window = country_window.rowsBetween(1 - params.window, 0)
    weights = enumerate(params.serial_weights(), start=1)
    infectiousness = sum(
        weight * F.lag("estimated_cases", lag).over(country_window)
        for lag, weight in weights
    )
    num_partitions = estimate_partitions_for_filled_days(raw_df, reports_df)
    daily_df = (
        _estimate_country_daily_cases(
            smooth_daily_cases(_get_current_totals(raw_df, reports_df, num_partitions)),
            num_partitions,
        )
        .withColumn("pressure", infectiousness)
        .filter(F.col("pressure").isNotNull())
        .withColumns(
            {
                "seen": F.sum(F.col("estimated_cases") * F.col("coverage")).over(
                    trailing_window
                ),
                "exposure": F.sum(F.col("pressure") * F.col("coverage")).over(
                    trailing_window
                ),
                "days": F.count("*").over(trailing_window),
            }
        )
        .filter(
            (F.least("seen", "exposure") >= params.min_window_cases)
            & (F.col("days") == params.window)
        )
    )
    # Downweight cases for overdispersion so that intervals for large countries are not too narrow.
    case_weight = 1 / (1 + params.overdispersion * F.col("seen") / params.window)
    shape = params.prior_shape + case_weight * F.col("seen")
    rate = params.prior_rate + case_weight * F.col("exposure")
    tail_probability = (1 - params.credibility) / 2
    return daily_df.select(
        "country_region",
        "report_date",
        F.date_sub(
            "report_date", params.infection_to_report + params.window // 2
        ).alias("infection_date"),
        "estimated_cases",
        "coverage",
        (shape / rate).alias("r_mean"),
        _gamma_quantile(shape, rate, tail_probability).alias("r_lower"),
        _gamma_quantile(shape, rate, 1 - tail_probability).alias("r_upper"),
    )


def _get_current_totals(
    raw_df: DataFrame, reports_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Return confirmed totals per series and day, with the latest report overriding the loaded total.

    A retracted (null) total is treated as negative, so that day is excluded.
    """
    latest_reports_df = get_latest_reports(
        reports_df.filter(F.col("dataset") == "confirmed")
    ).select(
        *SERIES_DAY_KEY, F.coalesce("cumulative_count", F.lit(-1)).alias("reported")
    )
    combined_df = raw_df.unionByName(latest_reports_df, allowMissingColumns=True)
    daily_df = aggregate_daily_totals(
        combined_df, ["cumulative_confirmed", "reported"], num_partitions
    )
    current_total = F.coalesce("reported", "cumulative_confirmed")
    return daily_df.select(
        *SERIES_KEY, "report_date", current_total.alias("cumulative_confirmed")
    ).filter("cumulative_confirmed >= 0")


def _estimate_country_daily_cases(
    series_daily_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Return reporting coverage and coverage-adjusted cases for each country and day.

    Days with no data are forward-filled from the previous day's estimate, with a coverage of 0.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("report_date")
    next_day = F.date_add("report_date", 1)
    observed_df = series_daily_df.filter(observed_cases().isNotNull()).withColumns(
        {
            "level": F.avg("cases").over(series_window.rowsBetween(-6, 0)),
            "back_on": F.lead("report_date").over(series_window),
        }
    )
    cohorts_df = observed_df.groupBy("country_region", "report_date", "back_on").agg(
        F.sum("cases").alias("cases"), F.sum("level").alias("level")
    )
    # Series that stop reporting count as `missing` until they resume, at their last ratio to those still reporting.
    reports_next_day = F.col("back_on").eqNullSafe(next_day)
    continuing_level = F.sum(F.when(reports_next_day, F.col("level"))).over(
        Window.partitionBy("country_region", "report_date")
    )
    missing_ratio = F.when(~reports_next_day, ratio(F.col("level"), continuing_level))
    events_df = (
        cohorts_df.repartition(num_partitions, "country_region")
        .withColumn("missing", missing_ratio)
        .selectExpr(
            "country_region",
            "stack(3, report_date, cases, NULL, report_date + 1, NULL, missing, back_on, NULL, -missing)"
            " AS (report_date, cases, change)",
        )
    )
    daily_df = events_df.groupBy("country_region", "report_date").agg(
        F.sum("cases").alias("cases"), sum_or_zero("change").alias("change")
    )
    total_missing_ratio = F.sum("change").over(
        Window.partitionBy("country_region").orderBy(F.asc_nulls_last("report_date"))
    )
    coverage_df = daily_df.withColumn(
        "coverage", 1 / (1 + F.round(total_missing_ratio, 9))
    ).filter("cases IS NOT NULL")
    return with_missing_days(coverage_df, ["country_region"]).select(
        "country_region",
        "report_date",
        (F.col("cases") / F.col("coverage")).alias("estimated_cases"),
        F.when(F.col("is_added"), 0.0).otherwise(F.col("coverage")).alias("coverage"),
    )


def _gamma_quantile(shape: Column, rate: Column, probability: float) -> Column:
    """Approximate a gamma quantile with the Wilson-Hilferty method, accurate to about 1% for `shape` >= 5."""
    cube_root = (
        1 - 1 / (9 * shape) + NormalDist().inv_cdf(probability) / (3 * F.sqrt(shape))
    )
    return shape / rate * F.pow(clamp_non_negative(cube_root), 3)
