"""Index and rank rows without shuffling a whole table or large group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.sizing import estimate_partitions
from tallyhouse.sources.scratch import checkpoint

# `monotonically_increasing_id` stores the row offset in these low bits and the partition id above them.
_ROW_OFFSET_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 0-based row index. The result is in index order within and across partitions.

    Rows are sorted in range partitions of bounded size, each offset by the row count of those before it.
    The checkpoint pins the sampled range bounds, so partition sizes and contents stay consistent across
    task retries. Ties are broken by input partition id, so equal rows may span partitions.
    """
    partitioned = checkpoint(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(estimate_partitions(df), *order_by, "_source")
        .sortWithinPartitions(*order_by, "_source")
        .drop("_source")
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    return partitioned.withColumn(
        output_col, offset + F.col(output_col) % (1 << _ROW_OFFSET_BITS)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `output_col`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `n` rows from
    each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def quantile_bucket(df: DataFrame, order_by: Column, num_buckets: int) -> Column:
    """Return each row's 0-based bucket among `num_buckets` approximate quantiles of the numeric `order_by`."""
    bounds = df.agg(
        F.percentile_approx(
            order_by, [i / num_buckets for i in range(1, num_buckets)], 100
        )
    ).first()[0]
    return sum(
        ((order_by > bound).cast("int") for bound in bounds or []), start=F.lit(0)
    )


def with_histogram_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank non-null integers within each group in descending order. Ties share a rank.

    Only each group's histogram is sorted, not its rows. The histogram stays small because `k` distinct
    integer counts require at least about `k * k / 4` cases in total.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc(value_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    histogram = df.groupBy(*group_cols, value_col).count()
    ranks = histogram.select(
        *group_cols,
        value_col,
        (F.sum("count").over(window) - F.col("count") + 1).alias(output_col),
    )
    return df.join(ranks, [*group_cols, value_col])
