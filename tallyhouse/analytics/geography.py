"""Geospatial analytics: grid aggregates for maps and clusters of locations with rising cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import max_date_subquery, week_start
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.proximity import with_cluster_id
from tallyhouse.operators.skew import SkewAwareLookup
from tallyhouse.schema import COORDINATES, INCREMENTS, SERIES_KEY
from tallyhouse.sources.scratch import checkpoint


def aggregate_weekly_grid(raw: DataFrame) -> DataFrame:
    """Sum weekly new cases and deaths per one-degree grid cell. Rows without coordinates share a null cell."""
    grid_columns = {
        "week_start": week_start("obs_date"),
        "cell_lat": F.when(_has_coordinates(), F.floor("latitude")).cast("int"),
        "cell_lon": F.when(_has_coordinates(), F.floor("longitude")).cast("int"),
    }
    return (
        raw.withColumns(grid_columns)
        .groupBy(*grid_columns)
        .agg(
            *(sum_or_zero(name).alias(name) for name in INCREMENTS),
            F.count_distinct(*SERIES_KEY).alias("series_count")
        )
    )


def find_outbreak_clusters(
    raw: DataFrame, max_distance_km: float = 15, window_days: int = 14
) -> DataFrame:
    """Cluster the series with rising cases by proximity. Clusters can cross country borders.

    Each cluster is labeled with its minimum series key.
    """
    members = checkpoint(
        with_cluster_id(
            _find_rising_series(raw, window_days), max_distance_km, "cluster"
        )
    )
    min_series_key = F.min(F.struct(*SERIES_KEY))
    clusters = members.groupBy("cluster").agg(
        min_series_key["country_region"].alias("cluster_country"),
        min_series_key["province_state"].alias("cluster_province"),
        F.count("*").alias("cluster_size"),
        F.sum("recent").alias("cluster_cases"),
    )
    return (
        SkewAwareLookup(clusters, ["cluster"])
        .join(members.select(*SERIES_KEY, "cluster"))
        .drop("cluster")
    )


def _find_rising_series(raw: DataFrame, window_days: int) -> DataFrame:
    """Return geolocated series whose last `window_days` of cases exceed the prior window, with their latest coordinates."""
    age_days = F.col("age")
    cases = F.col("new_confirmed")
    # Pre-aggregate so that selecting the latest coordinates sorts only these rows, not the whole raw table.
    positions = (
        raw.withColumn("age", F.date_diff(max_date_subquery(raw), "obs_date"))
        .groupBy(*SERIES_KEY, *COORDINATES)
        .agg(
            sum_or_zero(F.when(age_days < window_days, cases)).alias("recent"),
            sum_or_zero(
                F.when(age_days.between(window_days, 2 * window_days - 1), cases)
            ).alias("earlier"),
            F.min(age_days).alias("age"),
        )
    )
    return (
        positions.groupBy(*SERIES_KEY)
        .agg(
            F.sum("recent").alias("recent"),
            F.sum("earlier").alias("earlier"),
            F.min(F.when(_has_coordinates(), F.struct(age_days, *COORDINATES))).alias(
                "position"
            ),
        )
        .filter("recent > 0 AND recent > earlier AND position IS NOT NULL")
        .select(*SERIES_KEY, "recent", "position.latitude", "position.longitude")
    )


def _has_coordinates() -> Column:
    """Check whether a row has known coordinates. Sources encode missing coordinates as nulls or (0, 0)."""
    latitude, longitude = map(F.col, COORDINATES)
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )
