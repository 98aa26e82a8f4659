"""Queries that load the raw table and build, test, update and publish the models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyhouse.operators import marts
from tallyhouse.operators.ordering import quantile_bucket
from tallyhouse.plans.impact import diff_marts
from tallyhouse.plans.incremental import IncrementalMart, MergedTable, preview_merge
from tallyhouse.schema import CLEAN_TABLE_SCHEMA, TOTALS
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_raw, read_reports, read_table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_NUM_BATCHES = 2


def country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country mart: daily totals, increments, correction flag, fatality rate and 7-day average."""
    return marts.build_country_mart(marts.staging(read_raw(spark, data_dir)))


def global_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the global mart, sorted by date: worldwide totals, increments and number of reporting countries."""
    return marts.build_global_mart(country_daily(spark, data_dir)).orderBy(
        "report_date"
    )


def upsert_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all reports into the stored raw table and return the full table, flagging inserted and updated rows."""
    table = MergedTable(spark, new_scratch_path(spark, "merged-table"))
    table.start(read_raw(spark, data_dir))
    table.merge(read_reports(spark, data_dir), 1)
    return table.read()


def incremental_country_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the country mart, apply report batches incrementally in arrival order, and return the updated mart."""
    mart = IncrementalMart(spark, new_scratch_path(spark, "incremental-mart"))
    mart.start(read_raw(spark, data_dir))
    reports_df = read_reports(spark, data_dir)
    batch_id_col = quantile_bucket(reports_df, F.col("report_id"), _NUM_BATCHES) + 1
    for batch_id in range(1, _NUM_BATCHES + 1):
        mart.apply(reports_df.filter(batch_id_col == batch_id), batch_id)
    return mart.read()
