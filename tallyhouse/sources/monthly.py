"""A month-partitioned Parquet layout for series-day rows, so small updates scan little data.

Partition pruning skips unrelated months. Files are sorted by series, so min/max statistics skip most
of the remaining data. The files are plain Parquet, which Spark can split across as many tasks as needed.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.schema import SERIES_KEY

MONTH = "month"


def write_by_month(
    df: DataFrame, output_dir: str, in_null_partition: Column, rebalance: bool = True
) -> None:
    """Write `df` to a new directory, partitioned by month. Adaptive execution splits large months across tasks.

    Rows matching `in_null_partition` get a null month; use it for the few rows that readers need regardless of date.
    With `rebalance=False` there is no shuffle, and each task writes a file for each of its months.
    """
    with_month_df = df.withColumn(
        MONTH, F.when(~in_null_partition, month_start("obs_date"))
    )
    with_month_df = (
        with_month_df.hint("rebalance", MONTH) if rebalance else with_month_df
    )
    with_month_df.sortWithinPartitions(MONTH, *SERIES_KEY).write.partitionBy(
        MONTH
    ).parquet(output_dir)


def build_pruning_filter(
    df: DataFrame, day: str = "obs_date", margin_days: int = 0
) -> Column:
    """Build a pushdown filter of literals covering the countries or series in `df` and their dates +/- `margin_days`.

    The filter matches whole months, the null partition and key ranges, so a join is still needed to select the
    exact rows. `margin_days` must be less than a month.
    """
    month_sets = (
        F.collect_set(month_start(F.date_add(day, offset)))
        for offset in (-margin_days, 0, margin_days)
    )
    key_cols = [name for name in SERIES_KEY if name in df.columns]
    min_max_exprs = (F.array(F.min(name), F.max(name)) for name in key_cols)
    affected_months, *key_ranges = df.agg(
        F.array_distinct(F.concat(*month_sets)), *min_max_exprs
    ).first()
    partition_filter = F.col(MONTH).isin(affected_months) | F.col(MONTH).isNull()
    return reduce(
        and_,
        (F.col(name).between(*bounds) for name, bounds in zip(key_cols, key_ranges)),
        partition_filter,
    )
