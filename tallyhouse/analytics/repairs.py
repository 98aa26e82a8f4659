"""Gap filling and smoothing of cumulative totals, for consumers that need dense or non-decreasing series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import let, alias_columns, evaluate_once
from tallyhouse.functions.dates import max_date_subquery
from tallyhouse.functions.measures import holds, coalesce_zero
from tallyhouse.functions.sequences import isotonic_fit, places_of_slips
from tallyhouse.operators.daily import (
    BLOCK_DAYS,
    collect_confirmed_histories,
    last_non_null_before,
    build_sorted_blocks,
)
from tallyhouse.schema import SERIES_KEY, TOTALS


def forward_fill_totals(raw: DataFrame) -> DataFrame:
    """Forward-fill each series' totals for every day from its first date to the table's latest date.

    Each block is exploded into the days from its first row up to the next block's, which avoids sorting daily rows.
    """
    first_day = F.unix_date("block_start") + F.expr("bit_count((seen & -seen) - 1)")
    next_first_day = F.lead(first_day).over(
        Window.partitionBy(*SERIES_KEY).orderBy("block_start")
    )
    blocks = build_sorted_blocks(raw, SERIES_KEY, **dict.fromkeys(TOTALS, "max"))
    daily = (
        blocks.withColumns(
            {
                "following": next_first_day,
                **{name: last_non_null_before(name, SERIES_KEY) for name in TOTALS},
            }
        )
        .withColumn(
            "until",
            F.coalesce(F.col("following") - 1, F.unix_date(max_date_subquery(raw))),
        )
        .withColumn("day", F.explode(F.sequence(first_day, "until")))
    )
    day_offset = F.least(F.col("day") - F.unix_date("block_start"), F.lit(BLOCK_DAYS))
    return daily.select(
        *SERIES_KEY,
        F.date_from_unix_date("day").alias("report_date"),
        *(
            F.get(name, F.least(day_offset + 1, F.lit(BLOCK_DAYS))).alias(name)
            for name in TOTALS
        ),
        holds(F.getbit("seen", day_offset) == 0).alias("is_added"),
    )


def fit_isotonic_totals(raw: DataFrame) -> DataFrame:
    """Return each series' confirmed totals with their isotonic (non-decreasing least-squares) regression fit."""
    daily_rows = F.inline(
        F.arrays_zip("dates", "counts", isotonic_fit(F.col("counts")))
    )
    return collect_confirmed_histories(raw).select(
        *SERIES_KEY,
        daily_rows.alias("report_date", "cumulative_confirmed", "fitted_confirmed"),
    )


def smooth_daily_cases(totals: DataFrame, max_pending_days: int = 7) -> DataFrame:
    """Estimate daily `cases` without reporting artifacts, for every day from a series' first row to its last.

    `totals` must have at most one confirmed total per series and day. Dips and spikes that are later reverted
    are treated as missing. Unless there is a permanent correction, a series' cases sum to its latest total.
    `basis` records how each day's value was derived:

    - `counted`, `spread`: an increase in the total, distributed evenly over the `days_spanned` since its last change.
      This smooths out gaps, stale totals and the backlogs that follow them.
    - `held`: the total was reported unchanged and no backlog followed, so there were no cases.
    - `pending`: like `held`, but for at most `max_pending_days` ending at the latest total. A backlog may still arrive.
    - `not_started`, `opening`: no cases before the first positive total, which is assigned entirely to its report date.
    - `correction`, `unreported`: the total decreased permanently, or no later total exists. Cases are unknown (null).
    """
    daily = _explode_days_between_changes(_drop_retracted_totals(totals))
    is_initial = F.col("moved_on").isNull()
    is_increase = F.col("next_move") > 0
    span_days = F.date_diff("moves_on", "moved_on")
    basis = (
        F.when(F.col("next_rise").isNull(), "unreported")
        .when(is_initial, F.when(F.col("rise") > 0, "opening").otherwise("not_started"))
        .when(is_increase, F.when(span_days == 1, "counted").otherwise("spread"))
        .when(F.col("next_rise") < 0, "correction")
        .when(
            F.col("next_move").isNull()
            & (F.date_diff("last_filed_on", "moved_on") <= max_pending_days),
            "pending",
        )
        .otherwise("held")
    )
    cases = (
        F.when(is_initial, coalesce_zero("rise"))
        .when(is_increase, F.col("next_move") / span_days)
        .otherwise(0.0)
    )
    output_columns = {
        "cases": F.when(F.col("next_rise") >= 0, cases),
        "days_spanned": F.when(is_increase, span_days),
        "basis": basis,
    }
    return daily.select(*SERIES_KEY, "report_date", *alias_columns(output_columns))


def observed_cases() -> Column:
    """Return the smoothed `cases` on days when the value reflects that day's transmission, otherwise null."""
    return F.when(F.col("basis").isin("counted", "spread", "held"), F.col("cases"))


def _drop_retracted_totals(totals: DataFrame) -> DataFrame:
    """Return each series' `first_date` and `last_date`, with `dates` and `counts` arrays that exclude retracted totals."""
    count = F.col("cumulative_confirmed")
    report = F.when(count.isNotNull(), F.struct("report_date", count))
    series = totals.groupBy(*SERIES_KEY).agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.sort_array(F.collect_list(report)).alias("reports"),
    )

    def drop_reports_at(indices: Column) -> Column:
        return F.filter("reports", lambda _, index: ~F.array_contains(indices, index))

    counts = F.col("reports.cumulative_confirmed")
    valid_reports = let(let(counts, places_of_slips), drop_reports_at)
    cleaned = series.withColumn(
        "kept",
        evaluate_once(
            F.when(F.sort_array(counts) != counts, valid_reports).otherwise(
                F.col("reports")
            )
        ),
    )
    arrays = {
        "dates": F.col("kept.report_date"),
        "counts": F.col("kept.cumulative_confirmed"),
    }
    return cleaned.select(
        *SERIES_KEY,
        "first_date",
        "last_date",
        F.inline(F.array(F.struct(*alias_columns(arrays)))),
    )


def _explode_days_between_changes(series: DataFrame) -> DataFrame:
    """Return one row per series and day, with the total's previous and next changes and the delta at its next report.

    Each series is exploded into changes, each change into the reports since the previous change, and each report
    into the days it covers. Adjacent values are looked up by array index to avoid sorting daily rows. The index
    after the last report is a sentinel for the days that no report covers.
    """

    def delta_at(index: Column) -> Column:
        return F.get("counts", index) - coalesce_zero(F.get("counts", index - 1))

    change_index = F.col("move")
    prev_change_index = F.get("moves", F.col("number") - 1)
    report_index = F.col("place")
    change_indices = F.filter(
        F.sequence(F.lit(0), F.size("counts")),
        lambda index: ~holds(delta_at(index) == 0),
    )
    start_day = F.unix_date(
        F.coalesce(F.date_add(F.get("dates", report_index - 1), 1), "first_date")
    )
    end_day = F.unix_date(F.coalesce(F.get("dates", report_index), "last_date"))
    daily = (
        series.withColumn("moves", evaluate_once(change_indices))
        .select("*", F.posexplode("moves").alias("number", "move"))
        .withColumn(
            "place",
            F.explode(F.sequence(coalesce_zero(prev_change_index + 1), change_index)),
        )
        .withColumn(
            "day",
            F.explode(F.when(start_day <= end_day, F.sequence(start_day, end_day))),
        )
    )
    output_columns = {
        "report_date": F.date_from_unix_date("day"),
        "rise": F.when(F.col("day") == end_day, delta_at(report_index)),
        "next_rise": delta_at(report_index),
        "next_move": delta_at(change_index),
        "moved_on": F.get("dates", prev_change_index),
        "moves_on": F.get("dates", change_index),
        "last_filed_on": F.try_element_at("dates", F.lit(-1)),
    }
    return daily.select(*SERIES_KEY, *alias_columns(output_columns))
