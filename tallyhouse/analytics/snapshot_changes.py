"""Snapshot comparisons: changes between a feed's two latest snapshots, and conflicts between feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.locations import STANDARD_ALIASES, Aliases, standardize_names
from tallyhouse.operators.skew import repartition_for_expansion
from tallyhouse.schema import CELL_KEY, DATASETS
from tallyhouse.sources.snapshots import (
    FEED_DATASET_KEY,
    select_files_by_id,
    get_latest_file_ids,
    read_cells,
    with_header,
)


def diff_latest_snapshots(files: DataFrame) -> DataFrame:
    """Return the cells added, removed or restated between each feed's two latest readable files."""
    has_previous = F.max("recency").over(Window.partitionBy(*FEED_DATASET_KEY)) == 2
    latest_files = _get_latest_readable_files(files, count=2).withColumn(
        "has_older", has_previous
    )
    is_latest = F.col("recency") == 1
    count = F.col("cumulative_count")
    old_count = F.max(F.when(~is_latest, count))
    new_count = F.max(F.when(is_latest, count))
    change_kind = (
        F.when(F.bool_and(is_latest), "added")
        .when(~F.bool_or(is_latest), "removed")
        .when(~old_count.eqNullSafe(new_count), "restated")
    )
    return (
        read_cells(latest_files.filter("has_older"))
        .groupBy(*FEED_DATASET_KEY, "province_state", "country_region", "obs_date")
        .agg(
            change_kind.alias("change_kind"),
            old_count.alias("old_count"),
            new_count.alias("new_count"),
        )
        .filter(F.col("change_kind").isNotNull())
    )


def find_conflicting_cells(
    files: DataFrame, aliases: Aliases = STANDARD_ALIASES
) -> DataFrame:
    """Return the cells whose totals differ across the feeds' latest readable files, with the minimum and maximum.

    Duplicate cells within a feed resolve to the maximum total. Ties between feeds are broken by the lowest feed ID.
    """
    latest_files = _get_latest_readable_files(
        files.filter(F.col("dataset").isin(*DATASETS)), count=1
    )
    cells = standardize_names(read_cells(latest_files), aliases).dropna(
        subset=["country_region", "cumulative_count"]
    )
    feed_totals = cells.groupBy("feed_id", *CELL_KEY).agg(
        F.max("cumulative_count").alias("figure")
    )
    ranges = feed_totals.groupBy(*CELL_KEY).agg(
        F.count("*").alias("feed_count"),
        F.min("figure").alias("lowest_count"),
        F.min_by("feed_id", F.struct("figure", "feed_id")).alias("lowest_feed_id"),
        F.max("figure").alias("highest_count"),
        F.min_by("feed_id", F.struct(-F.col("figure"), "feed_id")).alias(
            "highest_feed_id"
        ),
    )
    return ranges.filter("lowest_count < highest_count")


def _get_latest_readable_files(files: DataFrame, count: int) -> DataFrame:
    """Return each feed's latest `count` readable files, co-located as text to avoid shuffling the many parsed cells."""
    latest_ids = get_latest_file_ids(
        with_header(files).filter("problem IS NULL"), count
    )
    return repartition_for_expansion(
        select_files_by_id(files, latest_ids), *FEED_DATASET_KEY
    )
