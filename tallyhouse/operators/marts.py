"""Models built on the raw table: staging, the country mart and the global mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import rate_pct, sum_or_zero
from tallyhouse.schema import COORDINATES, MEASURES, SERIES_KEY

ROLLING_WINDOW_ROWS = 7

# Defined as SQL strings so that the persisted view and the DataFrame share one definition.
STAGING_COLUMNS = (
    "obs_date AS report_date",
    *SERIES_KEY,
    *COORDINATES,
    *(f"coalesce({measure}, 0) AS {measure}" for measure in MEASURES),
    "is_data_correction",
)


def staging(raw: DataFrame) -> DataFrame:
    """Project raw rows onto the staging schema, filling null measures with 0 and dropping extra columns."""
    return raw.selectExpr(*STAGING_COLUMNS)


def build_country_mart(staged: DataFrame) -> DataFrame:
    """Sum provinces to one row per country and day, with the correction flag, fatality rate and rolling average."""
    country_totals = staged.groupBy("report_date", "country_region").agg(
        *(sum_or_zero(measure).alias(measure) for measure in MEASURES),
        F.bool_or("is_data_correction").alias("had_data_correction"),
    )
    return with_indicators(country_totals)


def with_indicators(country_days: DataFrame) -> DataFrame:
    """Add the fatality rate and the rolling average of new cases over each country's last seven rows.

    The window input has one row per day regardless of the number of provinces. The frame is row-based,
    so it spans more than seven days when dates are missing.
    """
    window = (
        Window.partitionBy("country_region")
        .orderBy("report_date")
        .rowsBetween(1 - ROLLING_WINDOW_ROWS, 0)
    )
    return with_fatality_rate(country_days).withColumn(
        "new_confirmed_7day_avg", F.avg("new_confirmed").over(window)
    )


def with_fatality_rate(df: DataFrame) -> DataFrame:
    """Add deaths as a percentage of confirmed cases, or null where there are no cases."""
    return df.withColumn(
        "case_fatality_rate_pct",
        rate_pct(F.col("cumulative_deaths"), F.col("cumulative_confirmed")),
    )


def build_global_mart(country_mart: DataFrame) -> DataFrame:
    """Aggregate the country mart to one row per day. Countries are unique per day, so no distinct count is needed."""
    return country_mart.groupBy("report_date").agg(
        *(sum_or_zero(measure).alias(f"global_{measure}") for measure in MEASURES),
        F.count("country_region").alias("countries_reporting"),
    )
