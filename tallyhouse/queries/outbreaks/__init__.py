"""Epidemiological reports on the outbreak."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import geography, mortality, periods, sketches, spread
from tallyhouse.queries.warehouse import country_daily
from tallyhouse.sources.tables import read_raw, read_table
from tallyhouse.sources.warehouse import Warehouse


def weekly_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's weekly cases and deaths, week-over-week change and global rank."""
    return periods.aggregate_country_weekly(read_raw(spark, data_dir))


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five provinces by new cases for each country and week."""
    return periods.get_top_provinces(read_raw(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly increments and closing totals at province, country and global level."""
    return periods.build_monthly_rollup(read_raw(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's day-of-week reporting pattern."""
    return periods.compute_weekday_effects(read_raw(spark, data_dir))


def seven_day_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' trailing 7-day new cases per 100,000 residents."""
    return spread.compute_incidence(
        read_raw(spark, data_dir), read_table(spark, data_dir, "populations")
    )


def country_rates_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's cumulative cases and deaths per 100,000 residents, with the number of series covered."""
    return spread.compute_country_burden(
        read_raw(spark, data_dir), read_table(spark, data_dir, "populations")
    )


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' doubling time, indexed by time since its 100th case."""
    return spread.compute_doubling_times(read_raw(spark, data_dir))


def growth_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential trend to new cases for each series and month."""
    return spread.fit_monthly_growth(read_raw(spark, data_dir))


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each country's outbreak waves, with their start, peak, end and size."""
    return spread.detect_waves(read_raw(spark, data_dir))


def lagged_fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths as a percentage of cases confirmed two weeks earlier."""
    return mortality.compute_lagged_fatality_rates(country_daily(spark, data_dir))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each country's cases and deaths at lags of 0 to 28 days."""
    return mortality.compute_lag_correlations(country_daily(spark, data_dir))


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly new cases and deaths on a one-degree grid."""
    return geography.aggregate_weekly_grid(read_raw(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring series with rising cases into outbreak areas."""
    return geography.find_outbreak_clusters(read_raw(spark, data_dir))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate how many series had cases or corrections in a 28-day window."""
    warehouse = Warehouse.for_job(spark, "sketches")
    daily_sketches_df = sketches.build_daily_sketches(read_raw(spark, data_dir))
    return sketches.estimate_trailing_series_counts(
        warehouse.replace_table(f"{warehouse.marts}.daily_sketches", daily_sketches_df)
    )


def approx_new_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of new cases across locations."""
    return sketches.compute_new_case_quantiles(read_raw(spark, data_dir))
