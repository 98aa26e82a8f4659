"""Tests that incremental merges match a full rebuild, however reports are batched or replayed."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.incremental import MergedTable
from tallyhouse.schema import COUNT_REPORTS_SCHEMA
from tallyhouse.sources.tables import read_reports
from tests.builders import day, make_raw_table, table
from tests.compare import assert_same_rows, get_physical_plan


def split_reports_by_hash(spark, data_dir: str, num_batches: int) -> list:
    return [
        read_reports(spark, data_dir).filter(
            F.pmod(F.xxhash64("report_id"), num_batches) == n
        )
        for n in range(num_batches)
    ]


def make_report(day_offset: int, count: int | None) -> tuple:
    return (
        day_offset,
        datetime(2024, 6, 1),
        "confirmed",
        "North",
        "Aria",
        day(day_offset),
        count,
    )


def test_merge_writes_only_reported_days_and_next_row_after_each(spark, folder):
    merged = MergedTable(spark, folder)
    totals = [10, 20, 30, 40, None, None, None, 80, 90]
    merged.start(
        make_raw_table(spark, {("Aria", "North"): totals, ("Aria", "South"): totals})
    )
    merged.merge(
        table(spark, COUNT_REPORTS_SCHEMA, [make_report(1, 25), make_report(5, 70)]), 1
    )
    deltas = merged.moves(1).select("obs_date", "cumulative_confirmed", "new_confirmed")
    assert_same_rows(
        deltas,
        [(day(1), 5, 5.0), (day(2), 0, -5.0), (day(5), 70, 30.0), (day(7), 0, -30.0)],
    )


def test_merge_prunes_month_partitions_and_pushes_down_series_filter(
    spark, folder, stored_steps, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    merged = MergedTable(spark, folder)
    merged.start(
        make_raw_table(
            spark, {("Aria", "North"): range(150), ("Borea", "South"): range(150)}
        )
    )
    merged.merge(table(spark, COUNT_REPORTS_SCHEMA, [make_report(70, 0)]), 1)
    plan = get_physical_plan(stored_steps[-1])
    assert re.search(
        r"PartitionFilters: \[\(\(month#\d+ = 2024-03-01\) OR isnull\(month#\d+\)\)\]",
        plan,
    )
    assert "LessThanOrEqual(country_region,Aria)" in plan
    assert_same_rows(
        merged.moves(1).select("obs_date", "new_confirmed"),
        [(day(70), -70.0), (day(71), 70.0)],
    )


def test_initial_load_writes_without_rebalance(spark, folder, stored_steps):
    merged = MergedTable(spark, folder)
    merged.start(make_raw_table(spark, {("Aria", "North"): [1, 3]}))
    assert "REBALANCE" not in get_physical_plan(stored_steps[-1])
    assert_same_rows(
        merged.moves(0).select("obs_date", "new_confirmed"),
        [(day(0), 1.0), (day(1), 2.0)],
    )


def test_merge_filters_stored_rows_without_shuffle_when_reports_exceed_broadcast_threshold(
    spark, folder, stored_steps, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    merged = MergedTable(spark, folder)
    merged.start(make_raw_table(spark, {("Aria", "North"): range(150)}))
    merged.merge(table(spark, COUNT_REPORTS_SCHEMA, [make_report(70, 0)]), 1)
    assert "BroadcastHashJoin LeftOuter" in get_physical_plan(stored_steps[-1])


def test_merge_is_unaffected_by_series_and_day_bitmap_collisions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("tallyhouse.plans.incremental._SERIES_BUCKETS", 1)
    merged = MergedTable(spark, folder)
    merged.start(
        make_raw_table(
            spark,
            {
                ("Aria", province): range(700)
                for province in ("North", "Shore", "South")
            },
        )
    )
    # A seven-day stride covers every bit position of a 64-bit word.
    offsets = range(1, 7 * 64, 7)
    south_report = (0, datetime(2024, 6, 1), "confirmed", "South", "Aria", day(650), 0)
    merged.merge(
        table(
            spark,
            COUNT_REPORTS_SCHEMA,
            [south_report, *(make_report(offset, 0) for offset in offsets)],
        ),
        1,
    )
    cells = [("South", 650), *(("North", offset) for offset in offsets)]
    expected = [
        (name, day(n + shift), float(n if shift else -n))
        for name, n in cells
        for shift in (0, 1)
    ]
    assert_same_rows(
        merged.moves(1).select("province_state", "obs_date", "new_confirmed"), expected
    )


def test_daily_appends_do_not_restore_stale_rows(spark, folder):
    merged = MergedTable(spark, folder)
    merged.start(make_raw_table(spark, {("Aria", "North"): [1, 2]}))
    batches = [{1: 3, 2: 4}, {3: 5, 4: 6}, {5: 7}, {9: 20}, {7: 10, -3: 0}]
    for batch_id, totals in enumerate(batches, start=1):
        merged.merge(
            table(
                spark,
                COUNT_REPORTS_SCHEMA,
                [make_report(*cell) for cell in totals.items()],
            ),
            batch_id,
        )
    expected = {-3: 0, 0: 1, 1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 7: 3, 9: 10}
    assert_same_rows(
        merged.read().select("obs_date", "new_confirmed"),
        [(day(n), new) for n, new in expected.items()],
    )
