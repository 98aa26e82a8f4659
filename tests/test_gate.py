"""Tests for the quality gate on individual tables and both ways of loading incoming rows."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.offers import GatedTargets
from tallyhouse.schema import CLEAN_TABLE_SCHEMA
from tallyhouse.sources.tables import read_table
from tests.builders import make_clean_row, table
from tests.compare import assert_same_rows


def make_batch(spark, target_id: int, batch_id: int, *rows: tuple):
    ids = {"row_id": batch_id, "batch_id": batch_id, "target_id": target_id}
    string_df = table(spark, CLEAN_TABLE_SCHEMA, rows).select(
        [F.col(name).cast("string") for name in CLEAN_TABLE_SCHEMA.names]
    )
    return string_df.selectExpr(
        *(f"{value}L AS {name}" for name, value in ids.items()),
        "*",
        "'note' AS remarks",
    )


def test_target_keeps_latest_valid_batch_across_loads(spark, folder):
    valid = make_clean_row()
    invalid = make_clean_row(latitude=91)
    loads = [
        (
            make_batch(spark, 1, 10, valid, valid).unionByName(
                make_batch(spark, 2, 11, valid)
            ),
            [(1, 10), (1, 10), (2, 11)],
        ),
        (make_batch(spark, 1, 13, valid, invalid), [(1, 10), (1, 10), (2, 11)]),
        (make_batch(spark, 1, 14, valid), [(1, 14), (2, 11)]),
        (make_batch(spark, 1, 12, valid), [(1, 14), (2, 11)]),
        (make_batch(spark, 1, 14, valid), [(1, 14), (2, 11)]),
    ]
    for batch_df, expected in loads:
        targets = GatedTargets(spark, folder)
        targets.offer(batch_df)
        assert_same_rows(targets.contents().select("target_id", "batch_id"), expected)
    assert_same_rows(
        targets.refused_batches().select("batch_id", "total_cases"), [(13, 1)]
    )
