"""Tests that sorts scale by adding partitions while partition size stays bounded. All test data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.repairs import forward_fill_totals
from tallyhouse.learning.change_points import detect_change_points
from tallyhouse.learning.reproduction import estimate_reproduction_numbers
from tallyhouse.operators.daily import (
    BLOCK_DAYS,
    collect_confirmed_histories,
    aggregate_daily_totals,
    build_day_blocks,
)
from tallyhouse.operators.sizing import bounded_aggregate
from tallyhouse.plans.exports import export_ordered
from tallyhouse.quality import series_audits
from tallyhouse.schema import CLEAN_TABLE_SCHEMA, COUNT_REPORTS_SCHEMA, SERIES_KEY
from tallyhouse.session import default_settings
from tests.builders import make_clean_row, day, make_raw_table, table
from tests.compare import assert_same_rows, get_physical_plan

NUM_DAYS = 40
ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with default_settings(spark, {"spark.tallyhouse.rowsPerTask": str(ROWS_PER_TASK)}):
        yield


def make_raw_for_tasks(spark, num_tasks: int) -> DataFrame:
    """Build a raw table with enough rows to fill the given number of tasks."""
    return make_raw_table(
        spark,
        {
            ("Aria", str(i)): range(NUM_DAYS)
            for i in range(num_tasks * ROWS_PER_TASK // NUM_DAYS)
        },
    )


def max_partition_size(df: DataFrame) -> int:
    return max(
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )


def get_repartition_counts(df: DataFrame) -> list[int]:
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


def sorts_by_report_date(df: DataFrame) -> bool:
    return re.search(r"report_date#\d+ ASC", get_physical_plan(df)) is not None


@pytest.mark.parametrize("tasks", [8, 24])
def test_daily_rows_per_partition_stay_bounded_as_input_grows(spark, tasks):
    raw = make_raw_for_tasks(spark, tasks)
    assert max_partition_size(aggregate_daily_totals(raw)) <= 2 * ROWS_PER_TASK
    assert (
        max_partition_size(collect_confirmed_histories(raw).select(F.explode("dates")))
        <= 2 * ROWS_PER_TASK
    )


def test_blocks_per_partition_stay_bounded_with_one_row_per_block(spark):
    rows = [
        make_clean_row(province_state=str(i // 10), obs_date=day(i % 10 * BLOCK_DAYS))
        for i in range(4000)
    ]
    blocks = build_day_blocks(
        table(spark, CLEAN_TABLE_SCHEMA, rows), SERIES_KEY, cumulative_confirmed="max"
    )
    assert max(blocks.rdd.glom().map(len).collect()) <= ROWS_PER_TASK / 2


def test_bounded_aggregate_matches_group_by_with_skewed_and_null_keys(spark):
    df = spark.range(9000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 1, id % 3001), 5) key", "nullif(id % 2, 0) odd"
    )
    keys = ["key", "odd"]
    agg_exprs = [F.count("*").alias("size"), F.sum("id").alias("total")]
    aggregated = bounded_aggregate(df, keys, agg_exprs)
    assert get_repartition_counts(aggregated)
    assert_same_rows(aggregated, df.groupBy(*keys).agg(*agg_exprs).collect())


def test_bounded_aggregate_partition_count_depends_on_key_cardinality(spark):
    def get_partition_counts(rows_per_key: int) -> list[int]:
        df = spark.range(2500 * rows_per_key).selectExpr("id % 2500 AS key")
        return get_repartition_counts(
            bounded_aggregate(df, ["key"], [F.count("*").alias("size")])
        )

    assert get_partition_counts(1) == get_partition_counts(20) == [24]


def test_reproduction_numbers_size_partitions_for_series_and_country_sorts(spark):
    assert get_repartition_counts(
        estimate_reproduction_numbers(
            make_raw_for_tasks(spark, 24), table(spark, COUNT_REPORTS_SCHEMA, [])
        )
    ) == [24, 24]


def test_increment_mismatch_partition_count_scales_with_input(spark):
    assert [
        get_repartition_counts(
            series_audits.find_increment_mismatches(make_raw_for_tasks(spark, tasks))
        )
        for tasks in (8, 24)
    ] == [[8], [24]]


def test_increment_mismatches_are_found_across_blocks_without_date_sort(spark):
    observations = [
        (0, 10, 10.0),
        (1, 12, 2.0),
        (40, None, None),
        (90, 20, 20.0),
        (91, 25, 5.0),
        (140, 30, 30.0),
    ]
    rows = [
        make_clean_row(
            obs_date=day(offset), cumulative_confirmed=total, new_confirmed=new
        )
        for offset, total, new in observations
    ]
    mismatches = series_audits.find_increment_mismatches(
        table(spark, CLEAN_TABLE_SCHEMA, rows)
    )
    expected = [(day(90), 20, 20.0, 12.0, True), (day(140), 30, 30.0, 25.0, False)]
    assert_same_rows(mismatches.drop(*SERIES_KEY), expected)
    assert not sorts_by_report_date(mismatches)


def test_change_point_partition_count_scales_with_input(spark):
    assert [
        get_repartition_counts(detect_change_points(make_raw_for_tasks(spark, tasks)))
        for tasks in (8, 24)
    ] == [[8], [24]]


def test_weekly_series_partition_count_accounts_for_gap_filled_days(spark):
    weekly = [None if offset % 7 else offset for offset in range(50)]
    raw = make_raw_table(
        spark,
        {("Aria", str(i)): weekly for i in range(24 * ROWS_PER_TASK // len(weekly))},
    )
    assert get_repartition_counts(detect_change_points(raw)) == [24]
    assert get_repartition_counts(
        estimate_reproduction_numbers(raw, table(spark, COUNT_REPORTS_SCHEMA, []))
    ) == [24, 24]


def test_stall_partition_count_scales_with_input(spark):
    assert [
        get_repartition_counts(
            series_audits.find_stalled_totals(make_raw_for_tasks(spark, tasks))
        )
        for tasks in (8, 24)
    ] == [[8], [24]]


def test_stalls_are_found_across_gaps_without_date_sort(spark):
    totals = [0] * 7 + [5] * 4 + [None] * 40 + [5] * 3 + [4] * 6 + [9] * 8
    stalls = series_audits.find_stalled_totals(
        make_raw_table(spark, {("Aria", "North"): totals})
    )
    assert_same_rows(
        stalls.drop(*SERIES_KEY),
        [(day(7), day(53), 7, 5, -1), (day(60), day(67), 8, 9, None)],
    )
    assert not sorts_by_report_date(stalls)


def test_forward_fill_keeps_partition_size_bounded(spark):
    assert (
        max_partition_size(forward_fill_totals(make_raw_for_tasks(spark, 24)))
        <= 2 * ROWS_PER_TASK
    )


def test_forward_fills_each_total_across_blocks_without_date_sort(spark):
    observations = [(0, None, 1), (3, 8, None), (50, None, 2), (70, 6, None)]
    rows = [
        make_clean_row(
            obs_date=day(offset),
            cumulative_confirmed=confirmed,
            cumulative_deaths=deaths,
        )
        for offset, confirmed, deaths in observations
    ]
    filled = forward_fill_totals(
        table(
            spark,
            CLEAN_TABLE_SCHEMA,
            [*rows, make_clean_row(province_state="South", obs_date=day(99))],
        )
    )
    totals = enumerate(zip([None] * 3 + [8] * 67 + [6] * 30, [1] * 50 + [2] * 50))
    expected = [
        ("North", day(offset), *counts, offset not in (0, 3, 50, 70))
        for offset, counts in totals
    ]
    assert_same_rows(
        filled.drop("country_region"), [*expected, ("South", day(99), 10, 1, False)]
    )
    assert not sorts_by_report_date(filled)


def test_ordered_export_sorts_range_partitions_of_bounded_size(spark, folder):
    make_raw_for_tasks(spark, 24).write.parquet(f"{folder}/raw")
    exported = export_ordered(spark.read.parquet(f"{folder}/raw"), folder)
    files = sorted(
        exported.groupBy("_metadata.file_name")
        .agg(F.collect_list("row_index"))
        .collect()
    )
    assert max(len(indexes) for _, indexes in files) <= 2 * ROWS_PER_TASK
    assert [index for _, indexes in files for index in indexes] == [
        *range(24 * ROWS_PER_TASK)
    ]
