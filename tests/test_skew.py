"""Tests that skew-safe operators match their plain equivalents and distribute a key holding a third of the rows."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.analytics.value_history import build_version_history
from tallyhouse.operators.daily import aggregate_by_day
from tallyhouse.operators.ordering import (
    quantile_bucket,
    with_histogram_rank,
    with_row_index,
)
from tallyhouse.operators.skew import (
    SkewAwareLookup,
    find_skewed_keys,
    null_safe_join,
    replicate_rows,
    split_by_group_size,
    deduplicate_within_batches,
    with_lag_columns,
)
from tests.builders import table
from tests.compare import assert_same_rows, get_physical_plan

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark, setting):
    """Return rows with a third keyed `hot` and some null keys; disable auto-broadcast and partition coalescing."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(0)
    keys = (
        "hot" if row_id % 3 == 0 else rng.choice([None, *map(str, range(200))])
        for row_id in range(NUM_ROWS)
    )
    rows = [
        (row_id, key, rng.randrange(-40, 40), rng.choice([None, 1, 2, 3]))
        for row_id, key in enumerate(keys)
    ]
    return table(spark, "id long, key string, day int, value long", rows).repartition(
        16, "id"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_null_keys_match_in_full_join(spark):
    left_df = table(spark, "key string, a int", [(None, 1), ("x", 2)])
    right_df = table(spark, "key string, b int", [(None, 3), ("y", 4)])
    assert_same_rows(
        null_safe_join(left_df, right_df, ["key"], "full"),
        [(None, 1, 3), ("x", 2, None), ("y", None, 4)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(100, "SortMergeJoin"), (100_000, "BroadcastHashJoin")]
)
def test_lookup_matches_plain_join_and_broadcasts_only_within_limit(
    skewed, how, limit, strategy
):
    lookup_df = (
        skewed.groupBy("key")
        .agg(F.count("*").alias("size"))
        .filter("size > 9 OR key IS NULL")
    )
    joined_df = SkewAwareLookup(lookup_df, ["key"], limit).join(skewed, how)
    assert strategy in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df, null_safe_join(skewed, lookup_df, ["key"], how).collect()
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_salts_only_hot_keys_in_proportion_to_frequency(skewed):
    (hot_hash,) = skewed.select(F.xxhash64(F.lit("hot"))).first()
    assert find_skewed_keys(skewed, ["key"]) == {hot_hash: 20}
    assert (
        find_skewed_keys(skewed, ["id"])
        == find_skewed_keys(skewed.limit(0), ["key"])
        == {}
    )
    assert "Generate" not in get_physical_plan(
        SkewAwareLookup(skewed.select("id"), ["id"], max_broadcast_bytes=0).join(skewed)
    )
    joined_df = SkewAwareLookup(
        skewed.select("key").distinct(), ["key"], max_broadcast_bytes=0
    ).join(skewed)
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert [row.key for row in partition_counts_df.filter("count > 1").collect()] == [
        "hot"
    ]


def test_lag_columns_match_window_lag(skewed):
    actual_df = with_lag_columns(
        skewed, ["key"], "day", [F.col("id")], {"before": "value"}
    )
    expected_df = skewed.withColumn(
        "before", F.lag("value").over(Window.partitionBy("key").orderBy("day", "id"))
    )
    assert_same_rows(actual_df, expected_df.collect())
    assert max_partition_fraction(actual_df.filter("before IS NOT NULL")) < 0.25


def test_split_by_group_size_keeps_groups_intact(skewed):
    small_groups_df, large_groups_df = split_by_group_size(skewed, ["key"], 100)
    assert_same_rows(large_groups_df, skewed.filter("key = 'hot'").collect())
    assert_same_rows(
        small_groups_df, skewed.filter("key IS DISTINCT FROM 'hot'").collect()
    )
    assert split_by_group_size(skewed, ["key"], NUM_ROWS // 3) == (skewed, None)


def test_replicate_rows_distributes_large_counts_across_partitions(spark):
    replicated_df = replicate_rows(
        table(spark, "key string, copies long", [("a", 1), ("b", 400_001)]),
        "copies",
        "number",
    )
    stats_df = replicated_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("number"), F.max("number")
    )
    assert_same_rows(stats_df, [("a", 1, 1, 0), ("b", 400_001, 400_001, 400_000)])
    assert max_partition_fraction(replicated_df) < 0.5


def test_batch_deduplication_keeps_distinct_rows_and_reduces_duplicates(skewed):
    keys = [
        row.key for row in deduplicate_within_batches(skewed.select("key")).collect()
    ]
    assert set(keys) == {row.key for row in skewed.collect()}
    assert keys.count("hot") == 16


def test_row_index_is_contiguous_and_ordered_under_skew(skewed):
    indexed_df = with_row_index(skewed.select("key"), ["key"], "place")
    sorted_keys = sorted(
        (row.key for row in skewed.collect()), key=lambda key: key or ""
    )
    assert indexed_df.collect() == [
        (key, index) for index, key in enumerate(sorted_keys)
    ]
    assert max_partition_fraction(indexed_df) < 0.25


def test_histogram_rank_matches_window_rank(skewed):
    df = skewed.dropna()
    ranked_df = with_histogram_rank(df, ["value"], "day", "rank")
    expected_df = df.select(
        "id", F.rank().over(Window.partitionBy("value").orderBy(F.desc("day")))
    )
    assert_same_rows(ranked_df.select("id", "rank"), expected_df.collect())


def test_quantile_buckets_are_ordered_and_balanced(skewed):
    buckets = [
        bucket
        for _, bucket in sorted(
            skewed.select("id", quantile_bucket(skewed, F.col("id"), 4)).collect()
        )
    ]
    assert buckets == sorted(buckets)
    assert [buckets.count(bucket) for bucket in range(4)] == pytest.approx(
        [NUM_ROWS / 4] * 4, rel=0.1
    )


def test_aggregate_by_day_matches_group_by_before_and_after_unix_epoch(skewed):
    df = skewed.withColumn("obs_date", F.date_from_unix_date("day"))
    expected_df = df.groupBy("key", "obs_date").agg(F.sum("value"), F.max("id"))
    assert_same_rows(
        aggregate_by_day(df, ["key"], value="sum", id="max"), expected_df.collect()
    )
