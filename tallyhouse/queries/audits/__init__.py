"""Audits, repairs and exports of the raw table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import repairs
from tallyhouse.operators.daily import aggregate_daily_totals
from tallyhouse.plans import exports
from tallyhouse.quality import series_audits, table_audits
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_raw


def deaths_within_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that over 99% of each country's rows have no more deaths than confirmed cases."""
    return table_audits.check_plausibility_by_country(read_raw(spark, data_dir))


def duplicate_series_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate series-day keys, which the marts would double-count."""
    return table_audits.find_duplicate_days(read_raw(spark, data_dir))


def delta_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each series' stored increments sum to its latest totals."""
    return table_audits.reconcile_increments(read_raw(spark, data_dir))


def increment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which the marts overstate or understate new cases, such as totals recounted after a null."""
    return series_audits.find_increment_mismatches(read_raw(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's lag behind the latest date and count its stale series."""
    return table_audits.check_freshness(read_raw(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cases and deaths removed by corrections, by country and month."""
    return table_audits.summarize_monthly_corrections(read_raw(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges within each series."""
    return series_audits.find_gaps(read_raw(spark, data_dir))


def stalled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a series' total was unchanged, with the change that ended each period."""
    return series_audits.find_stalled_totals(read_raw(spark, data_dir))


def backlog_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose new cases are far above the series' trailing median."""
    return series_audits.find_spikes(read_raw(spark, data_dir))


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series' totals so that sums do not dip on days without a report."""
    return repairs.forward_fill_totals(read_raw(spark, data_dir))


def monotone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the closest non-decreasing curve to the confirmed totals using isotonic regression."""
    return repairs.fit_isotonic_totals(read_raw(spark, data_dir))


def evened_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each series' daily cases, spreading backlogs over earlier days and removing transient dips and spikes."""
    return repairs.smooth_daily_cases(
        aggregate_daily_totals(read_raw(spark, data_dir), ["cumulative_confirmed"])
    )


def ordered_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the totals sorted by country, province and date with a consecutive index, and return the exported rows."""
    return exports.export_ordered(
        read_raw(spark, data_dir), new_scratch_path(spark, "ordered-export")
    )


def long_to_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the totals as wide-format CSV files and return the cells of each line."""
    return exports.export_wide(
        read_raw(spark, data_dir), new_scratch_path(spark, "wide-export")
    )
