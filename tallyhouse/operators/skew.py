"""Joins and window functions for skewed tables, where one group may hold a large share of all rows."""

from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero, sum_or_zero
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import checkpoint

_COPIES_PER_CHUNK = 10_000
# Salt buckets are smaller than a task's share of rows, because hash partitioning distributes them unevenly.
_SALT_BUCKETS_PER_TASK = 8
_MIN_SALT_BUCKET_ROWS = 50


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `left.join(right, keys, how)`, except that a null key matches a null key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    deal_by: Column | None = None,
) -> DataFrame:
    """Perform a null-safe `inner`, `left`, `semi` or `anti` join, salting the left side's skewed keys.

    Keys are counted eagerly. Each skewed key gets salt buckets in proportion to its row count, and only
    those keys are replicated in `right`. `deal_by` determines a row's salt. It defaults to the input
    partition ID, which also spreads exact duplicates.
    """
    skewed_keys = find_skewed_keys(left, keys)
    if not skewed_keys:
        return null_safe_join(left, right.hint("merge"), keys, how)
    salt_counts = F.broadcast(
        left.sparkSession.createDataFrame(
            pa.table({"_hot": [*skewed_keys], "_salts": [*skewed_keys.values()]})
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(salt_counts, F.xxhash64(*keys) == F.col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_left = with_salt(
        left, F.pmod(F.spark_partition_id() if deal_by is None else deal_by, num_salts)
    )
    salted_right = with_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return null_safe_join(
        salted_left, salted_right.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that exceeds one salt bucket to the number of buckets it needs.

    There are a few buckets per shuffle partition, which bounds the number of skewed keys regardless of table size.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    counts = df.select(F.xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = dict(
        counts.filter(F.col("count") > _MIN_SALT_BUCKET_ROWS)
        .orderBy(F.desc("count"))
        .take(num_buckets + 1)
    )
    bucket_size = max(top_counts.pop(None, 0) / num_buckets, _MIN_SALT_BUCKET_ROWS)
    return {
        key: ceil(count / bucket_size)
        for key, count in top_counts.items()
        if count > bucket_size
    }


class SkewAwareLookup:
    """A lookup table with one row of scalar values per key, for joining to a much larger, possibly skewed table.

    Spark's size estimate for a filtered or aggregated table can be far off, so the lookup is checkpointed
    and measured. If it fits within `max_broadcast_bytes` it is broadcast, and the large table is
    not shuffled. Otherwise both are shuffled, and the large table's skewed keys are salted.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        max_broadcast_bytes: int = 32 << 20,
    ):
        self.facts = checkpoint(lookup_df)
        self._keys = keys
        string_bytes = (
            coalesce_zero(F.octet_length(name))
            for name, dtype in lookup_df.dtypes
            if dtype == "string"
        )
        (size_bytes,) = self.facts.agg(
            sum_or_zero(sum(string_bytes, start=F.lit(16 * len(lookup_df.columns))))
        ).first()
        self.is_empty = size_bytes == 0
        self._is_small = size_bytes <= max_broadcast_bytes

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table with a null-safe `inner`, `left`, `semi` or `anti` join."""
        if self._is_small:
            return null_safe_join(df, F.broadcast(self.facts), self._keys, how)
        return salted_join(df, self.facts, self._keys, how)


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of at most `max_rows`, and the rows in larger groups (`None` if there are none).

    Only a hash of each group key is shuffled for counting. Groups whose hashes collide are counted
    together, so a group is never split across the two outputs.
    """
    hashed = df.withColumn("_group", F.xxhash64(*group_cols))
    large_groups = SkewAwareLookup(
        hashed.groupBy("_group").count().filter(F.col("count") > max_rows), ["_group"]
    )
    if large_groups.is_empty:
        return df, None
    return large_groups.join(hashed, "anti").drop("_group"), large_groups.join(
        hashed, "semi"
    ).drop("_group")


def with_lag_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_by: Sequence[Column],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add `lag` columns per group, ordered by (`bucket_col`, `order_by`), without sorting a group in one task.

    `columns` maps each output column to its source column. Each bucket, such as a day, is sorted
    separately. Only the first row of each bucket then enters a group-wide window, to get the last
    values of the previous bucket. `bucket_col` must not contain nulls.
    """
    values = F.struct(*columns.values())
    bucket_window = Window.partitionBy(*group_cols, bucket_col).orderBy(*order_by)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_window = Window.partitionBy(
        *group_cols, F.when(F.col("_before").isNotNull(), F.col(bucket_col))
    ).orderBy(bucket_col)
    return (
        df.withColumns(
            {
                "_before": F.lag(values).over(bucket_window),
                "_closing": F.last(values).over(full_bucket_window),
            }
        )
        .withColumn(
            "_before", F.coalesce("_before", F.lag("_closing").over(boundary_window))
        )
        .withColumns(
            {name: F.col("_before")[source] for name, source in columns.items()}
        )
        .drop("_before", "_closing")
    )


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row `count_col` times, with a zero-based copy index in `index_col`.

    The work is first split into chunks and repartitioned, so that a very large count is spread across all cores.
    """
    last_index = F.col(count_col) - 1
    chunks = df.withColumn(
        "_from", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK)))
    )
    chunk_indices = F.sequence(
        "_from", F.least(F.col("_from") + (_COPIES_PER_CHUNK - 1), last_index)
    )
    return (
        chunks.repartition(_default_parallelism(df), *chunks.columns)
        .withColumn(index_col, F.explode(chunk_indices))
        .drop("_from", count_col)
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` does no map-side aggregation, so it would send all duplicates of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans are not shuffled."""
    return (
        df
        if df.rdd.getNumPartitions() >= _default_parallelism(df)
        else df.repartition(_default_parallelism(df))
    )


def repartition_for_expansion(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out. Adaptive execution would coalesce partitions based on their pre-expansion size."""
    return df.repartition(
        max(_default_parallelism(df), get_shuffle_partitions(df.sparkSession)), *keys
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
