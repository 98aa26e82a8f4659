"""Publication and revision history from the report log, which a full refresh does not retain."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.increments import with_daily_new
from tallyhouse.operators.reports import (
    get_latest_reports,
    get_first_and_last_reports,
    report_sort_key,
)
from tallyhouse.schema import CELL_KEY, TIMESTAMP_NTZ, SERIES_KEY


def compute_current_increments(reports: DataFrame) -> DataFrame:
    """Return each cell's current total and its delta from the series' previous cell. Decreases are flagged, not dropped."""
    cells = get_latest_reports(reports).select(*CELL_KEY, "cumulative_count")
    return with_daily_new(
        cells, "cumulative_count", "new_count", ["dataset", *SERIES_KEY]
    )


def get_totals_as_of(reports: DataFrame, as_of: datetime) -> DataFrame:
    """Return the totals as of a timezone-naive UTC timestamp, flagging those that were revised later."""
    is_published = F.col("published_at") <= F.lit(as_of.isoformat()).cast(TIMESTAMP_NTZ)
    cells = reports.groupBy(*CELL_KEY).agg(
        F.max(F.when(is_published, report_sort_key())).alias("known"),
        F.max(report_sort_key()).alias("last"),
    )
    is_revised = ~F.col("known.cumulative_count").eqNullSafe(
        F.col("last.cumulative_count")
    )
    return cells.filter(F.col("known").isNotNull()).select(
        *CELL_KEY,
        "known.report_id",
        "known.cumulative_count",
        is_revised.alias("revised_later"),
    )


def compute_revision_drift(reports: DataFrame) -> DataFrame:
    """Compute the difference between current and first published totals per dataset, country and day."""
    first_count = F.col("first.cumulative_count")
    last_count = F.col("last.cumulative_count")
    return (
        get_first_and_last_reports(reports)
        .groupBy("dataset", "country_region", "obs_date")
        .agg(
            F.count("*").alias("cell_count"),
            F.count_if(~first_count.eqNullSafe(last_count)).alias("revised_cells"),
            sum_or_zero(first_count).alias("first_total"),
            sum_or_zero(last_count).alias("current_total"),
            (sum_or_zero(last_count) - sum_or_zero(first_count)).alias("drift"),
        )
    )


def compute_publication_delays(reports: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days until a total's first and last reports, per dataset and country.

    `percentile_disc` keeps one counter per distinct delay, so memory use does not grow with country size.
    """
    delays = {
        f"{report}_delay": F.date_diff(F.to_date(f"{report}.published_at"), "obs_date")
        for report in ("first", "last")
    }
    percentiles = [
        F.expr(
            f"int(percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY {delay})) AS {delay}_p{percent}"
        )
        for delay, percent in (
            ("first_delay", 50),
            ("first_delay", 90),
            ("last_delay", 90),
        )
    ]
    return (
        get_first_and_last_reports(reports)
        .withColumns(delays)
        .groupBy("dataset", "country_region")
        .agg(
            F.count("*").alias("cell_count"),
            *percentiles,
            F.max("last_delay").alias("last_delay_max"),
        )
    )
