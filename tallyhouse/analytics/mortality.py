"""Lagged case fatality rates and correlations between cases and deaths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_window
from tallyhouse.functions.measures import coalesce_zero, rate_pct


def compute_lagged_fatality_rates(
    country_daily: DataFrame, lag_days: int = 14
) -> DataFrame:
    """Compute the country mart's cumulative deaths as a percentage of cumulative cases exactly `lag_days` earlier."""
    lagged_col = f"confirmed_{lag_days}_days_before"
    lag_window = calendar_window(
        ["country_region"], "report_date", -lag_days, -lag_days
    )
    lagged_cases = F.max("cumulative_confirmed").over(lag_window)
    daily = country_daily.select(
        "report_date",
        "country_region",
        "cumulative_deaths",
        lagged_cases.alias(lagged_col),
    )
    return daily.withColumn(
        "lagged_rate_pct", rate_pct(F.col("cumulative_deaths"), F.col(lagged_col))
    )


def compute_lag_correlations(
    country_daily: DataFrame, max_lag_days: int = 28
) -> DataFrame:
    """Correlate new cases with later new deaths for each country in the mart and each lag up to `max_lag_days`.

    Days are paired with a window, so the pairs are built and aggregated within each country's
    partition and are never shuffled.
    """
    lookahead_window = calendar_window(
        ["country_region"], "report_date", 0, max_lag_days
    )
    later_deaths = F.collect_list(
        F.struct(F.col("report_date").alias("later_date"), "new_deaths")
    ).over(lookahead_window)
    pairs = country_daily.withColumn("later", later_deaths).select(
        "country_region", "report_date", "new_confirmed", F.inline("later")
    )
    cases = F.col("new_confirmed")
    deaths = F.col("new_deaths")
    is_defined = (
        (F.count("*") >= 3)
        & (F.min(cases) < F.max(cases))
        & (F.min(deaths) < F.max(deaths))
    )
    # Computed manually because `corr` raises in ANSI mode when either input is constant.
    pearson = F.try_divide(
        F.covar_pop(cases, deaths), F.stddev_pop(cases) * F.stddev_pop(deaths)
    )
    correlations = pairs.groupBy(
        "country_region", F.date_diff("later_date", "report_date").alias("lag_days")
    ).agg(
        F.count("*").alias("pair_count"),
        F.when(is_defined, F.round(pearson, 9)).alias("correlation"),
    )
    stats_by_lag = F.map_from_entries(
        F.collect_list(F.struct("lag_days", F.struct("pair_count", "correlation")))
    )
    lag_stats = F.col("found")[F.col("lag_days")]
    return (
        correlations.groupBy("country_region")
        .agg(stats_by_lag.alias("found"))
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))))
        .select(
            "country_region",
            "lag_days",
            coalesce_zero(lag_stats["pair_count"]).alias("pair_count"),
            lag_stats["correlation"].alias("correlation"),
        )
    )
