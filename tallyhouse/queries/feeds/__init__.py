"""Queries over CSV snapshots downloaded from multiple feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.snapshot_changes import (
    find_conflicting_cells,
    diff_latest_snapshots,
)
from tallyhouse.operators.skew import ensure_min_partitions
from tallyhouse.plans.feeds import (
    consolidate,
    record_unreadable_files,
    refresh_feeds,
    store_current_files,
)
from tallyhouse.sources import snapshots
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest download for each feed and known dataset unmodified, and return every file's status."""
    return store_current_files(
        _read_snapshot_files(spark, data_dir), Warehouse.for_job(spark, "landing")
    )


def date_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date labels in each header to catch invalid and duplicate labels before a load."""
    return snapshots.parse_header_labels(_read_snapshot_files(spark, data_dir))


def unreadable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreadable files and their header errors, for reporting to the publisher."""
    return snapshots.find_unreadable_files(_read_snapshot_files(spark, data_dir))


def csv_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable files into typed cells. Unreadable files are logged and recorded in a table."""
    files_df = _read_snapshot_files(spark, data_dir)
    record_unreadable_files(files_df, Warehouse.for_job(spark, "snapshot_scan"))
    return snapshots.read_cells(
        ensure_min_partitions(files_df.select("file_id", "csv_text"))
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, removals and revisions in each feed's latest snapshot."""
    return diff_latest_snapshots(_read_snapshot_files(spark, data_dir))


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current totals that conflict across overlapping feeds, with the feeds reporting the min and max."""
    return find_conflicting_cells(
        _read_snapshot_files(spark, data_dir),
        read_table(spark, data_dir, "country_aliases"),
    )


def multi_feed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all feeds from their CSV text with a quality gate per feed, and return each feed's status."""
    aliases_df = read_table(spark, data_dir, "country_aliases")
    return refresh_feeds(
        _read_snapshot_files(spark, data_dir),
        Warehouse.for_job(spark, "feed_refresh"),
        aliases_df,
    )


def consolidate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid feeds into a table with one row per series and day, to avoid double-counting locations."""
    aliases_df = read_table(spark, data_dir, "country_aliases")
    return consolidate(
        _read_snapshot_files(spark, data_dir),
        Warehouse.for_job(spark, "consolidation"),
        aliases_df,
    )


def _read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_files")
