"""Queries over the log of published and revised totals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import revisions, value_history
from tallyhouse.sources.tables import read_reports
from tallyhouse.sources.warehouse import Warehouse


def daily_new_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the current totals to daily increments and flag downward corrections."""
    return revisions.compute_current_increments(read_reports(spark, data_dir))


def counts_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = datetime(2024, 5, 20)
) -> DataFrame:
    """Return point-in-time totals as of `instant`."""
    return revisions.get_totals_as_of(read_reports(spark, data_dir), instant)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite and return the history table, which holds every version of each total."""
    warehouse = Warehouse.for_job(spark, "revisions")
    history_df = value_history.build_version_history(read_reports(spark, data_dir))
    return warehouse.replace_table(f"{warehouse.marts}.revision_history", history_df)


def append_only_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far an append-only load of initial values would drift from the revised values."""
    return revisions.compute_revision_drift(read_reports(spark, data_dir))


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's delay in days until a total is first published and last revised."""
    return revisions.compute_publication_delays(read_reports(spark, data_dir))
