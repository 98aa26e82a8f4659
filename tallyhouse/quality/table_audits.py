"""Audits of the raw table's grain, consistency and freshness, which the quality gate does not cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.dates import max_date_subquery, month_start
from tallyhouse.functions.measures import (
    clamp_non_negative,
    latest_non_null,
    coalesce_zero,
    sum_or_zero,
)
from tallyhouse.operators.daily import build_day_blocks, with_block
from tallyhouse.operators.skew import SkewAwareLookup
from tallyhouse.quality.gate import DEATHS_WITHIN_CONFIRMED
from tallyhouse.schema import (
    CLEAN_TABLE_SCHEMA,
    COORDINATES,
    DATASETS,
    SERIES_KEY,
    SERIES_DAY_KEY,
)


def check_plausibility_by_country(raw_df: DataFrame) -> DataFrame:
    """Apply the quality gate's 99% rule per country, since the global rate can mask a small country's invalid rows."""
    confirmed = F.col("cumulative_confirmed")
    deaths = F.col("cumulative_deaths")
    valid_count = DEATHS_WITHIN_CONFIRMED.good_rows()
    row_count = F.count("*")
    return raw_df.groupBy("country_region").agg(
        row_count.alias("row_count"),
        F.count_if(confirmed.isNull() | deaths.isNull()).alias("null_rows"),
        F.count_if(deaths > confirmed).alias("exceeding_rows"),
        (valid_count / row_count).alias("pass_rate"),
        DEATHS_WITHIN_CONFIRMED.is_met(valid_count, row_count).alias("passed"),
    )


def find_duplicate_days(raw_df: DataFrame) -> DataFrame:
    """Find duplicate series-day keys, with counts of their distinct rows and coordinate pairs.

    A first pass reads only the keys to find day blocks with more rows than days. Only rows in those
    blocks are compared, and each step partially aggregates before the shuffle.
    """
    block_key = [*SERIES_KEY, "block_start"]
    duplicate_lookup = SkewAwareLookup(
        build_day_blocks(raw_df, SERIES_KEY)
        .filter("row_count > bit_count(seen)")
        .select(*block_key),
        block_key,
    )
    candidates_df = duplicate_lookup.join(with_block(raw_df), "semi")
    distinct_rows_df = candidates_df.groupBy(*CLEAN_TABLE_SCHEMA.names).agg(
        F.count("*").alias("row_count")
    )
    daily_counts_df = distinct_rows_df.groupBy(*SERIES_DAY_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(F.struct(*COORDINATES)).alias("coordinate_pairs"),
    )
    return daily_counts_df.filter("row_count > 1")


def reconcile_increments(raw_df: DataFrame) -> DataFrame:
    """Subtract each series' latest totals from its summed increments, marking it `balanced` if they match."""
    agg_exprs = []
    for dataset in DATASETS:
        latest_total = latest_non_null(f"cumulative_{dataset}")
        agg_exprs += [
            latest_total.alias(f"last_{dataset}"),
            (sum_or_zero(f"new_{dataset}") - coalesce_zero(latest_total)).alias(
                f"{dataset}_excess"
            ),
        ]
    series_df = raw_df.groupBy(*SERIES_KEY).agg(*agg_exprs)
    return series_df.withColumn(
        "balanced", (F.col("confirmed_excess") == 0) & (F.col("deaths_excess") == 0)
    )


def check_freshness(raw_df: DataFrame) -> DataFrame:
    """Compute how far each country's latest total lags the table's max date, and count its stale series."""
    reported_date = F.when(
        F.coalesce("cumulative_confirmed", "cumulative_deaths").isNotNull(),
        F.col("obs_date"),
    )
    series_df = raw_df.groupBy(*SERIES_KEY).agg(F.max(reported_date).alias("last_date"))
    return (
        series_df.withColumn(
            "days_behind", F.date_diff(max_date_subquery(raw_df), "last_date")
        )
        .groupBy("country_region")
        .agg(
            F.max("last_date").alias("last_date"),
            F.min("days_behind").alias("days_behind"),
            F.count("*").alias("series_count"),
            F.count_if(~F.col("days_behind").eqNullSafe(0)).alias("stale_series"),
        )
    )


def summarize_monthly_corrections(raw_df: DataFrame) -> DataFrame:
    """Aggregate correction flags, added cases, and removed cases and deaths by country and month."""
    metrics = {
        "flagged_rows": F.count_if("is_data_correction"),
        "flagged_series": F.bool_or("is_data_correction").cast("bigint"),
        "confirmed_added": F.sum(clamp_non_negative("new_confirmed")),
        "confirmed_removed": F.sum(clamp_non_negative(-F.col("new_confirmed"))),
        "deaths_removed": F.sum(clamp_non_negative(-F.col("new_deaths"))),
    }
    monthly_series_df = raw_df.groupBy(
        *SERIES_KEY, month_start("obs_date").alias("month_start")
    ).agg(*alias_columns(metrics))
    return monthly_series_df.groupBy("country_region", "month_start").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
