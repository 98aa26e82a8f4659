"""Approximate daily metrics from sketches whose size does not grow with the number of locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.schema import SERIES_KEY

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
_LOG_REGISTERS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000

_SKETCHES = ("active_series", "corrected_series")


def build_daily_sketches(raw: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of the series with new cases and the series with a correction."""
    series_hash = F.xxhash64(*SERIES_KEY)
    conditions = (F.col("new_confirmed") > 0, F.col("is_data_correction"))
    return raw.groupBy(F.col("obs_date").alias("report_date")).agg(
        *(
            F.hll_sketch_agg(F.when(condition, series_hash), _LOG_REGISTERS).alias(name)
            for name, condition in zip(_SKETCHES, conditions)
        )
    )


def estimate_trailing_series_counts(
    sketches: DataFrame, window_days: int = 28
) -> DataFrame:
    """Merge daily sketches to estimate distinct series over the `window_days` calendar days ending on each date."""
    period_ends = F.transform(
        F.sequence(F.lit(0), F.lit(window_days - 1)),
        lambda offset: F.date_add("report_date", offset),
    )
    periods = (
        sketches.withColumn("period_end", F.explode(period_ends))
        .groupBy("period_end")
        .agg(
            F.max("report_date").alias("report_date"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _SKETCHES
            ),
        )
    )
    return periods.filter("report_date = period_end").drop("period_end")


def compute_new_case_quantiles(raw: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of new cases across locations for each date."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "new_confirmed", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        raw.filter(F.col("new_confirmed").isNotNull())
        .groupBy(F.col("obs_date").alias("report_date"))
        .agg(
            F.count("*").alias("value_count"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )
