"""Select the first or latest report per cell, ordering by publication time and breaking ties by `report_id`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schema import CELL_KEY

PUBLICATION_ORDER = ("published_at", "report_id")


def report_sort_key() -> Column:
    """Return a report struct that sorts in publication order, so that `max` selects the latest report."""
    return F.struct(*PUBLICATION_ORDER, "cumulative_count")


def latest_report_for(dataset: str) -> Column:
    """Return an aggregate expression for the latest report struct of `dataset`."""
    return F.max(F.when(F.col("dataset") == dataset, report_sort_key()))


def get_first_and_last_reports(reports: DataFrame) -> DataFrame:
    """Return one row per cell, with its `first` and `last` reports as structs."""
    return reports.groupBy(*CELL_KEY).agg(
        F.min(report_sort_key()).alias("first"), F.max(report_sort_key()).alias("last")
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each cell, even if its count is null or negative."""
    return get_first_and_last_reports(reports).select(
        *CELL_KEY, "last.report_id", "last.published_at", "last.cumulative_count"
    )
