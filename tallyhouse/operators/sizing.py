"""Choose partition counts for sorts and aggregations from row counts and key cardinality.

Adaptive query execution sizes tasks by compressed shuffle bytes, and never exceeds the session's shuffle
partition count. Daily time series compress so well that a partition of a few megabytes needs hundreds to sort.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.session import get_shuffle_partitions

_ROWS_PER_TASK_KEY = "spark.tallyhouse.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000
# An aggregation group uses more memory than a row in a sort, so the per-task limit for groups is lower.
_GROUPS_PER_ROW = 0.5
# A key is hot once its row count reaches about an eighth of the per-task limit.
_SAMPLES_PER_TASK = 400
_HOT_KEY_SAMPLE_THRESHOLD = 50


def estimate_partitions(*dfs: DataFrame) -> int:
    """The least multiple of the cores that leaves a task at most `spark.tallyhouse.rowsPerTask` rows on average.

    The tables are counted at once, which costs little if they are stored.
    """
    return estimate_partitions_for_rows(
        dfs[0].sparkSession, sum(df.count() for df in dfs)
    )


def estimate_partitions_for_rows(spark: SparkSession, row_count: float) -> int:
    """Like `estimate_partitions`, but for a known row count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, ceil(row_count / (cores * _get_rows_per_task(spark))))


def bounded_aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*agg_exprs)` with a bounded number of groups per task, regardless of row order.

    A task keeps state for every group it sees, and one split of a compressed file can contain millions. Key
    cardinality is therefore estimated eagerly, and if it is too high the rows are repartitioned by key before
    aggregation. Hot keys would skew that shuffle, but there are few of them, so they are always combined map-side.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*agg_exprs)

    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    num_groups, max_groups_per_split = _estimate_key_cardinality(df, key_hash)
    groups_per_reducer = num_groups / min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    if max(
        max_groups_per_split, groups_per_reducer
    ) <= _GROUPS_PER_ROW * _get_rows_per_task(spark):
        return aggregate(df)
    # With no shuffle between the partial and the final aggregation, a task holds each of its groups twice.
    # Use only as many partitions as that requires, since shuffling to more than 200 buffers each split's rows.
    num_partitions = estimate_partitions_for_rows(
        spark, 2 * num_groups / _GROUPS_PER_ROW
    )
    is_hot = key_hash.isin(_sample_hot_keys(df, key_hash))
    repartitioned = df.filter(~is_hot).repartition(num_partitions, *keys)
    return aggregate(repartitioned).unionByName(aggregate(df.filter(is_hot)))


def _estimate_key_cardinality(df: DataFrame, key: Column) -> tuple[int, int]:
    """Estimate the total number of distinct keys and the maximum in any one input partition."""
    # Without `evaluate_once`, the optimizer would assign every row of an in-memory table to the first partition.
    by_partition = df.select(evaluate_once(key).alias("key")).groupBy(
        F.spark_partition_id()
    )
    sketches = by_partition.agg(F.hll_sketch_agg("key").alias("keys"))
    total_keys = F.hll_sketch_estimate(F.hll_union_agg("keys"))
    keys_per_partition = F.hll_sketch_estimate("keys")
    return sketches.agg(total_keys, F.max(keys_per_partition)).fillna(0).first()


def _sample_hot_keys(df: DataFrame, key: Column) -> list[int]:
    """Return the keys that are frequent in a random sample. They affect where rows are aggregated, not the result."""
    sampled = df.sample(
        min(1.0, _SAMPLES_PER_TASK / _get_rows_per_task(df.sparkSession)), seed=0
    )
    return [
        value
        for value, _ in sampled.groupBy(key)
        .count()
        .filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
        .collect()
    ]


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(_ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))
