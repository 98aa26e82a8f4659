"""Streaming jobs, each backfilled from a stored table with one stop and restart midway."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import hours_since_epoch
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_reports, read_table
from tallyhouse.streaming.counts import CorrectionAlerts, CountryTotals, LatestCounts
from tallyhouse.streaming.hourly import HourlyQuality
from tallyhouse.streaming.pairs import MeasurePairs
from tallyhouse.streaming.runner import StreamJob, replay
from tallyhouse.streaming.snapshots import SnapshotRefresh


def stream_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest total for each cell from the report stream."""
    return _replay_reports(spark, data_dir, LatestCounts)


def stream_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live country totals and fatality rates, with each revision replacing the previous value."""
    return _replay_reports(spark, data_dir, CountryTotals)


def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open alerts for decreasing totals."""
    return _replay_reports(spark, data_dir, CorrectionAlerts)


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, withdrawn, negative and late reports by publication hour."""
    return _replay_reports(spark, data_dir, HourlyQuality)


def stream_measure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match confirmed and deaths reports as they arrive, and return both the pairs and the unmatched reports."""
    return _replay_reports(spark, data_dir, MeasurePairs)


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each feed's long-format table whenever a newer readable snapshot arrives."""
    job = SnapshotRefresh(
        spark,
        new_scratch_path(spark, "stream"),
        read_table(spark, data_dir, "country_aliases"),
    )
    return replay(
        job,
        read_table(spark, data_dir, "snapshot_files"),
        hours_since_epoch("landed_at"),
    )


def _replay_reports(
    spark: SparkSession, data_dir: str, job: type[StreamJob]
) -> DataFrame:
    return replay(
        job(spark, new_scratch_path(spark, "stream")),
        read_reports(spark, data_dir),
        F.col("report_id"),
    )
