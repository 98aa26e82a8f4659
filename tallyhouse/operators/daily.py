"""Aggregate the raw table to one row per group and day.

The raw table may contain any number of duplicate keys, so rows are aggregated before being partitioned
by group. This bounds each group's size by its date range, and every window or array over a series
builds on that result.

Grouping by day barely shrinks a table with few duplicates: each row's key columns would be shuffled
once to aggregate and again to partition by group. Instead, days are pivoted into *blocks*, only the
blocks are shuffled, and they are exploded once partitioned by group. The raw rows are repartitioned
by block first only if a task would otherwise hold too many blocks.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import let, alias_columns
from tallyhouse.operators.sizing import (
    bounded_aggregate,
    estimate_partitions,
    estimate_partitions_for_rows,
)
from tallyhouse.schema import SERIES_KEY, SERIES_DAY_KEY, TOTALS

# Longer blocks shuffle fewer rows, but each extra day adds one comparison per raw row and measure.
BLOCK_DAYS = 16


def aggregate_by_day(
    raw: DataFrame,
    group_cols: Sequence[str],
    num_partitions: int | None = None,
    /,
    **aggregates: str,
) -> DataFrame:
    """Aggregate to one row per group and `report_date`. Each keyword maps a column to a SQL aggregate function.

    The result is partitioned by group, so windows over a group need no further shuffle. Sorting
    the blocks first leaves the days in order, which reduces the window sort to a single pass.
    `num_partitions` defaults to an estimate based on the size of `raw`.
    """
    days = explode_blocks(
        build_sorted_blocks(raw, group_cols, num_partitions, **aggregates)
    )
    return days.selectExpr(
        *group_cols, "report_date", *(f"{name}[slot] AS {name}" for name in aggregates)
    )


def aggregate_daily_cases(
    raw: DataFrame, group_cols: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Sum `new_confirmed` per group and `report_date`, treating nulls as 0."""
    return aggregate_by_day(raw, group_cols, new_confirmed="sum").fillna(0)


def aggregate_daily_totals(
    raw: DataFrame,
    total_cols: Sequence[str] = TOTALS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the maximum of each running total per series and `report_date`, or null if all values are null."""
    return aggregate_by_day(
        raw, SERIES_KEY, num_partitions, **dict.fromkeys(total_cols, "max")
    )


def get_confirmed_totals(
    raw: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return `cumulative_confirmed` per series and `report_date`, omitting dates without a value."""
    return aggregate_daily_totals(
        raw.filter("cumulative_confirmed IS NOT NULL"),
        ["cumulative_confirmed"],
        num_partitions,
    )


def estimate_partitions_for_filled_days(*tables: DataFrame) -> int:
    """Estimate the partitions needed once each series is gap-filled from its first date to its last."""
    days = reduce(
        DataFrame.unionByName, (table.select(*SERIES_DAY_KEY) for table in tables)
    )
    spans = days.groupBy(*SERIES_KEY).agg(
        (F.date_diff(F.max("obs_date"), F.min("obs_date")) + 1).alias("days")
    )
    return estimate_partitions_for_rows(
        days.sparkSession, spans.agg(F.sum("days")).first()[0] or 0
    )


def collect_confirmed_histories(raw: DataFrame) -> DataFrame:
    """Return one row per series, with its confirmed totals in the date-ordered arrays `dates` and `counts`."""
    blocks = build_day_blocks(
        raw.filter("cumulative_confirmed IS NOT NULL"),
        SERIES_KEY,
        cumulative_confirmed="max",
    )
    counts = F.col("cumulative_confirmed")
    dates = F.transform(
        counts,
        lambda count, slot: F.when(count.isNotNull(), F.date_add("block_start", slot)),
    )
    block = F.struct(
        "block_start",
        F.array_compact(dates).alias("dates"),
        F.array_compact(counts).alias("counts"),
    )
    partitioned = blocks.repartition(estimate_partitions(raw), *SERIES_KEY)
    series = partitioned.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(block)).alias("blocks")
    )
    return series.select(
        *SERIES_KEY,
        *(F.flatten(f"blocks.{name}").alias(name) for name in ("dates", "counts")),
    )


def with_missing_days(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Forward-fill missing dates within each group, flagging the generated rows with `is_added`."""
    next_date = F.lead("report_date").over(
        Window.partitionBy(*group_cols).orderBy("report_date")
    )
    fill_until = F.coalesce(F.date_sub(next_date, 1), "report_date")
    return (
        df.withColumn("_until", fill_until)
        .withColumn(
            "_day",
            F.explode(F.sequence(F.unix_date("report_date"), F.unix_date("_until"))),
        )
        .withColumn("is_added", F.col("_day") > F.unix_date("report_date"))
        .withColumn("report_date", F.date_from_unix_date("_day"))
        .drop("_until", "_day")
    )


def build_day_blocks(
    raw: DataFrame, group_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per group and block, with an array of daily aggregates for each named column.

    `row_count` is the number of raw rows in the block, and `seen` is a bitmask of the days that have rows.
    """
    agg_exprs = {
        "row_count": F.count("*"),
        "seen": F.expr("bit_or(shiftleft(1, slot))"),
    }
    for name, function in aggregates.items():
        slot_exprs = ", ".join(
            f"{function}({name}) FILTER (WHERE slot = {slot})"
            for slot in range(BLOCK_DAYS)
        )
        agg_exprs[name] = F.expr(f"array({slot_exprs})")
    return bounded_aggregate(
        with_block(raw), [*group_cols, "block_start"], alias_columns(agg_exprs)
    )


def build_sorted_blocks(
    raw: DataFrame,
    group_cols: Sequence[str],
    num_partitions: int | None = None,
    /,
    **aggregates: str,
) -> DataFrame:
    """Return the output of `build_day_blocks`, partitioned by group and sorted by date within each group."""
    partitioned = build_day_blocks(raw, group_cols, **aggregates).repartition(
        num_partitions or estimate_partitions(raw), *group_cols
    )
    return partitioned.sortWithinPartitions(*group_cols, "block_start")


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per day that has data, adding `slot` and `report_date`."""
    slots = blocks.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))
    )
    return slots.filter("getbit(seen, slot) = 1").withColumn(
        "report_date", F.date_add("block_start", "slot")
    )


def last_non_null_before(value_col: str, group_cols: Sequence[str]) -> Column:
    """Return an array of the group's last non-null `value_col` before each slot and at the end of the block.

    The window runs over blocks, so the lookback avoids sorting daily rows.
    """

    def last_non_null(values: Column, index: Column) -> Column:
        return F.coalesce(
            *(F.get(values, index - lag) for lag in range(BLOCK_DAYS + 1))
        )

    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_value = F.last(
        last_non_null(F.col(value_col), F.lit(BLOCK_DAYS)), ignorenulls=True
    ).over(preceding_blocks)
    padded_values = F.concat(F.array(previous_value), value_col)
    return let(
        padded_values,
        lambda values: F.transform(
            values, lambda _, index: last_non_null(values, index)
        ),
    )


def with_block(raw: DataFrame) -> DataFrame:
    """Add `block_start`, the first date of each row's block, and `slot`, the row's day offset within it."""
    with_slot = raw.withColumn("slot", F.pmod(F.unix_date("obs_date"), BLOCK_DAYS))
    return with_slot.withColumn("block_start", F.date_sub("obs_date", "slot"))


def block_start(day: date) -> date:
    """Return the first date of the block containing `day`."""
    return day - timedelta((day - date(1970, 1, 1)).days % BLOCK_DAYS)
