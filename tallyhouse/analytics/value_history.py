"""SCD Type 2 history of each cell's published values and their validity intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import hours_since_epoch
from tallyhouse.operators.skew import split_by_group_size, repartition_for_expansion
from tallyhouse.schema import CELL_KEY

_VERSION_COLUMNS = (
    *CELL_KEY,
    "version_no",
    "cumulative_count",
    "valid_from",
    "valid_to",
)


def build_version_history(reports: DataFrame, skew_threshold: int = 1000) -> DataFrame:
    """Build one numbered version per cell and value change. Timestamp ties resolve to the highest `report_id`.

    Most cells have only a few reports and are sorted in a single window. Cells with more than
    `skew_threshold` reports are partitioned by hour instead, which needs more shuffles but gives the same rows.
    """
    regular, skewed = split_by_group_size(
        reports.withColumnRenamed("published_at", "valid_from"),
        CELL_KEY,
        skew_threshold,
    )
    versions = _build_versions_by_cell(regular)
    return (
        versions
        if skewed is None
        else versions.unionByName(_build_versions_by_hour(skewed))
    )


def _build_versions_by_cell(reports: DataFrame) -> DataFrame:
    count = F.col("cumulative_count")
    valid_from = F.col("valid_from")
    cell_window = Window.partitionBy(*CELL_KEY).orderBy(valid_from, "report_id")
    return (
        reports.withColumn(
            "is_overruled", valid_from.eqNullSafe(F.lead(valid_from).over(cell_window))
        )
        .filter("NOT is_overruled")
        .withColumn(
            "starts",
            (F.row_number().over(cell_window) == 1)
            | ~count.eqNullSafe(F.lag(count).over(cell_window)),
        )
        .filter("starts")
        .withColumns(
            {
                "version_no": F.row_number().over(cell_window),
                "valid_to": F.lead(valid_from).over(cell_window),
            }
        )
        .select(*_VERSION_COLUMNS)
    )


def _build_versions_by_hour(reports: DataFrame) -> DataFrame:
    """Detect changes within each hour, then link the hours' first reports to derive `version_no` and `valid_to`."""
    hour_window = Window.partitionBy(*CELL_KEY, "hour").orderBy("valid_from")
    versioned = repartition_for_expansion(
        _link_hours(_find_changes_within_hours(reports)), *CELL_KEY, "hour"
    ).withColumns(
        {
            "version_no": (
                F.first("versions_before").over(hour_window)
                + F.count_if("starts").over(hour_window)
            ).cast("int"),
            "valid_to": F.coalesce(
                F.lead("valid_from").over(hour_window),
                F.first("next_start").over(hour_window),
            ),
        }
    )
    return versioned.filter("starts").select(*_VERSION_COLUMNS)


def _find_changes_within_hours(reports: DataFrame) -> DataFrame:
    """Keep the first report per cell and hour (`opens`) and those that change the count, adding hourly summary columns."""
    count = F.col("cumulative_count")
    hour_window = Window.partitionBy(*CELL_KEY, "hour").orderBy("valid_from")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        reports.groupBy(*CELL_KEY, "valid_from")
        .agg(F.max_by(count, "report_id").alias("cumulative_count"))
        .withColumn("hour", hours_since_epoch("valid_from"))
        .withColumns(
            {
                "opens": F.row_number().over(hour_window) == 1,
                "before": F.lag(count).over(hour_window),
            }
        )
        .filter(F.col("opens") | ~count.eqNullSafe(F.col("before")))
        .withColumns(
            {
                "closing": F.last(count).over(full_hour_window),
                "changes": F.count("*").over(full_hour_window) - 1,
                "next_change": F.lead("valid_from").over(hour_window),
            }
        )
    )


def _link_hours(changes: DataFrame) -> DataFrame:
    """Flag version starts. Add the prior version count and the first start after the hour to each hour's first row."""
    # Each hour's first row has a null `own_hour`, so these rows share one window partition per cell.
    keyed = changes.withColumn("own_hour", F.when(~F.col("opens"), F.col("hour")))
    first_rows_window = Window.partitionBy(*CELL_KEY, "own_hour")
    asc_window = first_rows_window.orderBy("hour")
    desc_window = first_rows_window.orderBy(F.desc("hour"))
    is_changed = ~F.col("cumulative_count").eqNullSafe(
        F.lag("closing").over(asc_window)
    )
    flagged = keyed.withColumn(
        "starts", ~F.col("opens") | (F.row_number().over(asc_window) == 1) | is_changed
    )
    versions_in_hour = F.col("starts").cast("int") + F.col("changes")
    first_start = F.when(F.col("starts"), F.col("valid_from")).otherwise(
        F.col("next_change")
    )
    return flagged.withColumns(
        {
            "versions_before": F.sum(versions_in_hour).over(
                asc_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - versions_in_hour,
            "next_start": F.min(first_start).over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
