"""Queries over candidate clean tables, submitted to the quality gate as strings."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.offers import GatedTargets, load_with_quarantine
from tallyhouse.schema import CLEAN_TABLE_SCHEMA
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def gated_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each target with its latest valid batch and return the targets' stored rows."""
    targets = GatedTargets(spark, new_scratch_path(spark, "gated-targets"))
    targets.offer(_read_candidate_rows(spark, data_dir))
    return targets.contents()


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows, quarantine invalid ones, and return the failure reasons for each quarantined row."""
    quarantined_df = load_with_quarantine(
        _read_candidate_rows(spark, data_dir), Warehouse.for_job(spark, "quarantine")
    )
    return quarantined_df.select("row_id", "batch_id", "reasons", "failure_count")


def _read_candidate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_rows")
