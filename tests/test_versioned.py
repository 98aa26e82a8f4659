"""Tests for upserts, commits and compaction in versioned tables."""

from pathlib import Path
from random import Random

import pytest

from tallyhouse.schema import SERIES_KEY, STRING, LONG, build_schema
from tallyhouse.sources import versioned
from tallyhouse.sources.versioned import KeyedTable, MultiRowKeyedTable
from tests.builders import table
from tests.compare import assert_same_rows, get_physical_plan

TABLE_SCHEMA = build_schema(country_region=STRING, province_state=STRING, value=LONG)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_upserts_match_dict_updates_before_and_after_compaction(
    spark, folder, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(versioned, "_MAX_BROADCAST_HASHES", broadcast_limit)
    rng, expected = Random(0), {}
    keyed_table = KeyedTable(spark, folder, TABLE_SCHEMA, SERIES_KEY, fold_after=3)
    assert keyed_table.read().collect() == []
    for version, batch_size in enumerate([4, 0, 4, 4, 4]):
        changes = {
            (rng.choice(["Aria", None]), rng.choice("abc")): rng.randrange(99)
            for _ in range(batch_size)
        }
        expected |= changes
        rows = [(*key, value) for key, value in changes.items()]
        keyed_table.upsert(table(spark, TABLE_SCHEMA, rows), version)
        assert_same_rows(
            keyed_table.read(), [(*key, value) for key, value in expected.items()]
        )
        assert_same_rows(keyed_table.written_at(version), rows)


def test_late_arriving_row_does_not_overwrite_newer_row(spark, folder):
    keyed_table = KeyedTable(
        spark, folder, TABLE_SCHEMA, SERIES_KEY, newest_by=["value"], fold_after=2
    )
    for version, value in enumerate([5, 9, 7]):
        keyed_table.upsert(table(spark, TABLE_SCHEMA, [("Aria", "a", value)]), version)
    assert_same_rows(keyed_table.read(), [("Aria", "a", 9)])


def test_version_is_applied_once_and_only_if_committed(spark, folder, monkeypatch):
    keyed_table = KeyedTable(spark, folder, TABLE_SCHEMA, SERIES_KEY)
    keyed_table.upsert(table(spark, TABLE_SCHEMA, [("Aria", "first", 1)]), 0)
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "put_marker", lambda *_: None)
        keyed_table.upsert(table(spark, TABLE_SCHEMA, [("Aria", "cut short", 2)]), 1)
    keyed_table.upsert(table(spark, TABLE_SCHEMA, [("Aria", "resumed", 3)]), 1)
    keyed_table.upsert(table(spark, TABLE_SCHEMA, [("Aria", "repeated", 4)]), 1)
    assert_same_rows(keyed_table.read(), [("Aria", "first", 1), ("Aria", "resumed", 3)])


def generate_rows(spark, num_rows: int):
    key_exprs = "'Aria' AS country_region", "sha2(string(id), 256) AS province_state"
    return spark.range(num_rows).selectExpr(
        *key_exprs, "id AS value", "DATE '2024-01-01' AS obs_date"
    )


def test_read_parallelism_scales_with_table_size(spark, folder, setting):
    setting("spark.sql.files.maxPartitionBytes", "200k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "100k")
    keyed_table = KeyedTable(
        spark,
        folder,
        generate_rows(spark, 0).schema,
        SERIES_KEY,
        by_month=True,
        fold_after=1,
    )
    partition_counts = []
    for version, num_rows in enumerate([3, 40_000]):
        keyed_table.upsert(generate_rows(spark, num_rows), version)
        partition_counts.append(
            keyed_table.read().selectExpr("spark_partition_id()").distinct().count()
        )
    assert partition_counts[0] == 1 and partition_counts[1] >= 8
    assert keyed_table.read().count() == 40_000 and "Exchange" not in get_physical_plan(
        keyed_table.read()
    )


def test_compacts_small_changes_without_rewriting_large_table(spark, folder):
    keyed_table = MultiRowKeyedTable(
        spark, folder, TABLE_SCHEMA, ["value"], fold_after=2
    )
    keyed_table.append(generate_rows(spark, 20_000), 0)
    for version in range(1, 5):
        keys_df = table(spark, "value long", [(version,), (0,)])
        keyed_table.replace(
            keys_df, table(spark, TABLE_SCHEMA, [("Aria", str(version), 0)]), version
        )
    assert len(list(Path(folder, "commits").glob(f"{0:012d}-*"))) == 1
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 2
    assert_same_rows(keyed_table.read().filter("value < 5"), [("Aria", "4", 0)])


@pytest.mark.parametrize("fold_after", [1, 32])
def test_multi_row_replace_overwrites_or_deletes_all_rows_for_key(
    spark, folder, fold_after
):
    keyed_table = MultiRowKeyedTable(
        spark, folder, TABLE_SCHEMA, ["country_region"], fold_after=fold_after
    )
    keyed_table.append(
        table(
            spark,
            TABLE_SCHEMA,
            [("Aria", "a", 1), ("Aria", "b", 2), (None, "a", 3), ("Borea", "a", 4)],
        ),
        0,
    )
    keys_df = table(spark, "country_region string", [("Aria",), (None,)])
    keyed_table.replace(keys_df, table(spark, TABLE_SCHEMA, [("Aria", "c", 5)] * 2), 1)
    keyed_table.append(table(spark, TABLE_SCHEMA, [(None, "d", 6)]), 2)
    assert_same_rows(
        keyed_table.read(),
        [("Aria", "c", 5), ("Aria", "c", 5), ("Borea", "a", 4), (None, "d", 6)],
    )
