"""Per-series reporting audits: date gaps, stalled totals, backlog spikes and increment mismatches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns, evaluate_once
from tallyhouse.functions.dates import calendar_window
from tallyhouse.functions.measures import holds, median_of_sorted, coalesce_zero
from tallyhouse.operators.daily import (
    collect_confirmed_histories,
    get_confirmed_totals,
    aggregate_daily_cases,
    last_non_null_before,
    build_sorted_blocks,
    explode_blocks,
)
from tallyhouse.schema import SERIES_KEY


def find_gaps(raw_df: DataFrame) -> DataFrame:
    """Find date ranges within a series that have no confirmed total. The next increment covers the whole gap."""
    next_date = F.lead("report_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("report_date")
    )
    gaps_df = get_confirmed_totals(raw_df).select(
        *SERIES_KEY,
        F.date_add("report_date", 1).alias("gap_start"),
        F.date_sub(next_date, 1).alias("gap_end"),
        (F.date_diff(next_date, "report_date") - 1).alias("missing_days"),
    )
    return gaps_df.filter("missing_days > 0")


def find_stalled_totals(raw_df: DataFrame, min_dates: int = 7) -> DataFrame:
    """Find runs of dates on which a series repeated the same positive total, with the change that ended each run."""

    def total_at(index: Column) -> Column:
        return F.get("counts", index)

    indices = F.sequence(F.lit(0), F.size("counts") - 1)
    run_ends = F.filter(
        indices, lambda index: ~total_at(index).eqNullSafe(total_at(index + 1))
    )
    start_index = coalesce_zero(F.get("ends", F.col("number") - 1) + 1)
    end_index = F.col("last")
    series_df = collect_confirmed_histories(raw_df).withColumn(
        "ends", evaluate_once(run_ends)
    )
    runs_df = series_df.select(
        "*", F.posexplode("ends").alias("number", "last")
    ).select(
        *SERIES_KEY,
        F.get("dates", start_index).alias("start_date"),
        F.get("dates", end_index).alias("end_date"),
        (end_index - start_index + 1).alias("dates_held"),
        total_at(end_index).alias("held_total"),
        (total_at(end_index + 1) - total_at(end_index)).alias("next_change"),
    )
    return runs_df.filter(
        (F.col("dates_held") >= min_dates) & (F.col("held_total") > 0)
    )


def find_spikes(
    raw_df: DataFrame,
    min_cases: int = 50,
    factor: float = 5,
    lookback_days: int = 14,
    min_days: int = 7,
) -> DataFrame:
    """Find days whose new cases exceed `factor` times the series' trailing median."""
    lookback_window = calendar_window(SERIES_KEY, "report_date", -lookback_days, -1)
    return (
        aggregate_daily_cases(raw_df)
        .withColumn("recent", F.collect_list("new_confirmed").over(lookback_window))
        .filter((F.col("new_confirmed") >= min_cases) & (F.size("recent") >= min_days))
        .withColumn("recent", F.sort_array("recent"))
        .select(
            *SERIES_KEY,
            "report_date",
            "new_confirmed",
            median_of_sorted(F.col("recent")).alias("baseline"),
        )
        .filter(F.col("new_confirmed") > factor * F.col("baseline"))
    )


def find_increment_mismatches(raw_df: DataFrame) -> DataFrame:
    """Find days whose stored new cases differ from the change since the series' last non-null total.

    Increments are summed over all rows, as in the marts. `excess` holds the difference, which is the whole
    increment on a day without a total. After a null total, the load counts the entire next total as new
    cases; `is_recount` flags those days.
    """

    def daily_value(col_name: str) -> Column:
        return F.get(col_name, "slot")

    total = daily_value("cumulative_confirmed")
    stored_increment = coalesce_zero(daily_value("new_confirmed"))
    follows_null = daily_value("has_null") | daily_value("had_null")
    metrics = {
        "cumulative_confirmed": total,
        "new_confirmed": stored_increment,
        "excess": stored_increment
        - coalesce_zero(total - coalesce_zero(daily_value("last_known"))),
        "is_recount": holds(follows_null & (stored_increment == total)),
    }
    flagged_df = raw_df.withColumn("has_null", F.isnull("cumulative_confirmed"))
    blocks_df = build_sorted_blocks(
        flagged_df,
        SERIES_KEY,
        cumulative_confirmed="max",
        new_confirmed="sum",
        has_null="max",
    )
    previous_values = {
        "last_known": last_non_null_before("cumulative_confirmed", SERIES_KEY),
        "had_null": last_non_null_before("has_null", SERIES_KEY),
    }
    return (
        explode_blocks(blocks_df.withColumns(previous_values))
        .select(*SERIES_KEY, "report_date", *alias_columns(metrics))
        .filter("excess != 0")
    )
