"""Batch jobs that process files downloaded from many independent feeds."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.measures import holds, sum_or_zero
from tallyhouse.operators.clean_table import clean_table
from tallyhouse.operators.increments import with_increments
from tallyhouse.operators.locations import STANDARD_ALIASES, Aliases, standardize_names
from tallyhouse.operators.skew import SkewAwareLookup, ensure_min_partitions
from tallyhouse.quality.gate import verdicts
from tallyhouse.schema import (
    DATASETS,
    INCREMENTS,
    MEASURES,
    SERIES_KEY,
    SERIES_DAY_KEY,
    TOTALS,
    validate_dataset,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshots import (
    FEED_DATASET_KEY,
    select_files_by_id,
    get_latest_file_ids,
    read_histories,
    find_unreadable_files,
    with_header,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.wide_csv import DOWNLOAD_SUFFIX

log = logging.getLogger(__name__)


def store_current_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw layer with the latest download for each feed and known dataset, byte for byte.

    Returns a manifest of all files, with status (`current`, `superseded` or `refused`), size and SHA-256.
    """
    content = F.col("csv_text").cast("binary")
    current_files = _get_current_files(files).select(
        "file_id",
        *FEED_DATASET_KEY,
        "landed_at",
        F.concat("dataset", F.lit(DOWNLOAD_SUFFIX)).alias("file_name"),
        content.alias("content"),
    )
    stored = warehouse.replace_table(f"{warehouse.raw}.current_files", current_files)
    manifest = files.select(
        "file_id",
        *FEED_DATASET_KEY,
        F.length(content).cast("bigint").alias("size_bytes"),
        F.sha2(content, 256).alias("digest"),
    )
    status = (
        F.when(F.col("file_name").isNotNull(), "current")
        .when(F.col("dataset").isin(*DATASETS), "superseded")
        .otherwise("refused")
    )
    return manifest.join(
        stored.select("file_id", "file_name"), "file_id", "left"
    ).select(
        "file_id",
        *FEED_DATASET_KEY,
        status.alias("status"),
        "file_name",
        "size_bytes",
        "digest",
    )


def read_current_file(warehouse: Warehouse, feed_id: int, dataset: str) -> DataFrame:
    """Return the stored download for a feed and dataset, if any. Raises `ValueError` for an unknown dataset."""
    predicate = (F.col("feed_id") == feed_id) & (
        F.col("dataset") == validate_dataset(dataset)
    )
    return warehouse.spark.table(f"{warehouse.raw}.current_files").filter(predicate)


def record_unreadable_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the table of files with unreadable headers, logging a warning if there are any."""
    table_name = f"{warehouse.raw}.unreadable_files"
    stored = warehouse.replace_table(table_name, find_unreadable_files(files))
    if count := stored.count():
        log.warning(
            "%d snapshot files are unreadable; %s lists them", count, table_name
        )
    return stored


def refresh_feeds(
    files: DataFrame, warehouse: Warehouse, aliases: Aliases = STANDARD_ALIASES
) -> DataFrame:
    """Clean and validate each feed's latest pair of files, processing all feeds independently in the same pass.

    Overwrites `feed_daily` with the rows of the feeds that pass, and `feed_status` with the status
    of every feed. Returns `feed_status`.
    """
    current_files = _get_current_files(files)
    histories = materialize(
        standardize_names(read_histories(current_files), aliases), "feed-histories"
    )
    candidates = clean_table(histories, scope=["feed_id"])
    statuses = materialize(
        _build_feed_statuses(files, current_files, histories, candidates),
        "feed-statuses",
    )
    published_feeds = SkewAwareLookup(
        statuses.filter(F.col("status") == "published").select("feed_id"), ["feed_id"]
    )
    warehouse.replace_table(
        f"{warehouse.raw}.feed_daily", published_feeds.join(candidates, "semi")
    )
    return warehouse.replace_table(f"{warehouse.raw}.feed_status", statuses)


def consolidate(
    files: DataFrame, warehouse: Warehouse, aliases: Aliases = STANDARD_ALIASES
) -> DataFrame:
    """Refresh the feeds, and overwrite `consolidated_daily` with one row per series and day from the published feeds.

    Each total comes from the freshest feed with a non-null value; ties go to the highest feed ID, and duplicates
    within a feed to the highest total. Increments are recomputed, because the source feed can change within a series.
    """
    refresh_feeds(files, warehouse, aliases)
    feed_freshness = (
        files.filter(F.col("dataset").isin(*DATASETS))
        .groupBy("feed_id")
        .agg(F.max("landed_at").alias("landed_at"))
    )
    feed_daily = SkewAwareLookup(feed_freshness, ["feed_id"]).join(
        warehouse.spark.table(f"{warehouse.raw}.feed_daily")
    )
    agg_exprs = {"feed_count": F.count_distinct("feed_id")}
    columns = {}
    for dataset, name in zip(DATASETS, TOTALS):
        agg_exprs[dataset] = F.max(
            F.when(F.col(name).isNotNull(), F.struct("landed_at", "feed_id", name))
        )
        columns[name], columns[f"{dataset}_feed_id"] = (
            F.col(dataset)[name],
            F.col(dataset)["feed_id"],
        )
        columns[f"previous_{dataset}"] = F.lag(columns[name]).over(
            Window.partitionBy(*SERIES_KEY).orderBy("obs_date")
        )
    merged = with_increments(
        feed_daily.groupBy(*SERIES_DAY_KEY)
        .agg(*alias_columns(agg_exprs))
        .withColumns(columns)
    ).select(
        *SERIES_DAY_KEY,
        *MEASURES,
        "is_data_correction",
        *(f"{dataset}_feed_id" for dataset in DATASETS),
        "feed_count",
    )
    return warehouse.replace_table(f"{warehouse.raw}.consolidated_daily", merged)


def _get_current_files(files: DataFrame) -> DataFrame:
    return select_files_by_id(
        ensure_min_partitions(files),
        get_latest_file_ids(files.filter(F.col("dataset").isin(*DATASETS))).select(
            "file_id"
        ),
    )


def _build_feed_statuses(
    files: DataFrame,
    current_files: DataFrame,
    histories: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    metrics = {
        "last_date": F.max("obs_date"),
        **{f"total_{name}": sum_or_zero(name) for name in INCREMENTS},
        "correction_rows": F.count_if("is_data_correction"),
    }
    header_checks = (
        with_header(current_files)
        .groupBy("feed_id")
        .agg(*alias_columns({"files": F.count("*"), "problem": F.max("problem")}))
    )
    value_checks = histories.groupBy("feed_id").agg(
        F.bool_or("malformed").alias("malformed")
    )
    gate_results = verdicts(candidates, ["feed_id"], also=alias_columns(metrics))
    feeds = files.select("feed_id").distinct()
    for check_results in (header_checks, value_checks, gate_results):
        feeds = feeds.join(check_results, "feed_id", "left")
    status = (
        F.when(~F.col("files").eqNullSafe(len(DATASETS)), "missing_file")
        .when(F.col("problem").isNotNull(), "bad_header")
        .when(F.col("malformed"), "bad_value")
        .when(~holds(F.col("passed")), "gate_failed")
        .otherwise("published")
    )
    published_metrics = (
        F.when(status == "published", F.col(name)).alias(name)
        for name in ("row_count", *metrics)
    )
    return feeds.select("feed_id", status.alias("status"), *published_metrics)
