"""Compare locations by the shape of their epidemic curves, independent of scale."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import week_start
from tallyhouse.operators.neighbours import nearest_neighbours
from tallyhouse.schema import SERIES_KEY
from tallyhouse.sources.scratch import checkpoint


def build_weekly_curves(raw_df: DataFrame) -> DataFrame:
    """Build a non-negative weekly case `curve` for each series with cases, along with its sum and L2 norm (`length`)."""
    week = week_start("obs_date").alias("week")
    all_weeks = (
        raw_df.select(week)
        .distinct()
        .agg(F.sort_array(F.collect_list("week")))
        .scalar()
    )
    series_df = (
        raw_df.groupBy(*SERIES_KEY, week)
        .agg(F.sum("new_confirmed").alias("cases"))
        .filter("cases > 0")
        .groupBy(*SERIES_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "cases"))).alias(
                "by_week"
            ),
            F.sum("cases").alias("curve_cases"),
            F.sqrt(F.sum(F.col("cases") * F.col("cases"))).alias("length"),
        )
    )
    curve = F.transform(
        "calendar",
        lambda start_date: F.coalesce(F.col("by_week")[start_date], F.lit(0.0)),
    )
    return series_df.withColumn("calendar", all_weeks).select(
        *SERIES_KEY, curve.alias("curve"), "curve_cases", "length"
    )


def find_similar_series(raw_df: DataFrame, k: int = 5) -> DataFrame:
    """Find each series' `k` approximate nearest neighbours by the cosine similarity of their weekly curves."""
    normalized_df = build_weekly_curves(raw_df).withColumn(
        "unit", F.transform("curve", lambda cases: cases / F.col("length"))
    )
    return nearest_neighbours(normalized_df, SERIES_KEY, "unit", k).select(
        *SERIES_KEY,
        "rank_no",
        F.col("match.country_region").alias("match_country"),
        F.col("match.province_state").alias("match_province"),
        "similarity",
    )


def cluster_by_curve_shape(
    raw_df: DataFrame, max_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Assign series to at most `max_clusters` clusters, using k-means on each week's share of their cases."""
    features = array_to_vector(
        F.transform("curve", lambda cases: cases / F.col("curve_cases"))
    )
    features_df = checkpoint(
        build_weekly_curves(raw_df).select(
            *SERIES_KEY, "curve_cases", features.alias("features")
        )
    )
    if features_df.isEmpty():
        return features_df.withColumn("cluster_no", F.lit(0)).drop("features")
    model = KMeans(
        k=max_clusters, seed=seed, maxIter=50, tol=5e-4, predictionCol="cluster_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
