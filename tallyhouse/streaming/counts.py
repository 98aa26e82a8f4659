"""Streaming jobs that track each cell's latest cumulative count, handling late, duplicate and restated reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.increments import increment
from tallyhouse.operators.marts import with_fatality_rate
from tallyhouse.operators.reports import PUBLICATION_ORDER, get_latest_reports
from tallyhouse.operators.skew import SkewAwareLookup
from tallyhouse.schema import (
    CELL_KEY,
    COUNT_REPORTS_SCHEMA,
    DATASETS,
    DATE,
    BOOLEAN,
    TIMESTAMP_NTZ,
    DOUBLE,
    SERIES_KEY,
    STRING,
    TOTALS,
    LONG,
    build_schema,
)
from tallyhouse.sources.monthly import MONTH, build_pruning_filter
from tallyhouse.sources.versioned import (
    KeyedTable,
    MultiRowKeyedTable,
    build_key_filter,
)
from tallyhouse.streaming.runner import StreamJob

_CELL_TYPES = dict(zip(CELL_KEY, (STRING, STRING, STRING, DATE)))
_CURRENT_CELLS_SCHEMA = build_schema(
    **_CELL_TYPES, report_id=LONG, published_at=TIMESTAMP_NTZ, cumulative_count=LONG
)
_ALERTS_SCHEMA = build_schema(
    **_CELL_TYPES,
    cumulative_count=LONG,
    previous_date=DATE,
    previous_count=LONG,
    new_count=DOUBLE,
)
_SERIES_MONTH_SCHEMA = build_schema(
    dataset=STRING, country_region=STRING, province_state=STRING, **{MONTH: DATE}
)
_COUNTRY_TOTALS_SCHEMA = build_schema(
    obs_date=DATE,
    country_region=STRING,
    cumulative_confirmed=LONG,
    cumulative_deaths=LONG,
    provinces_reporting=LONG,
    case_fatality_rate_pct=DOUBLE,
)


class LatestCounts(StreamJob):
    """Maintain the latest report per cell. A late-arriving older report does not overwrite it."""

    input_schema = COUNT_REPORTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._cells = _open_cell_table(spark, folder)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cells.upsert(get_latest_reports(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._cells.read()


class CountryTotals(StreamJob):
    """Maintain totals and the fatality rate per country and day.

    Each batch re-aggregates the affected country-days from their current cells, so a
    restated count replaces the previous value.
    """

    input_schema = COUNT_REPORTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._cells = _open_cell_table(spark, folder)
        self._totals = KeyedTable(
            spark,
            f"{folder}/totals",
            _COUNTRY_TOTALS_SCHEMA,
            ["obs_date", "country_region"],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cells.upsert(
            get_latest_reports(batch_df.filter(F.col("dataset").isin(*DATASETS))),
            batch_id,
        )
        affected_keys = SkewAwareLookup(
            self._cells.written_at(batch_id).select(*self._totals.key).distinct(),
            self._totals.key,
        )
        pruning_filter = build_pruning_filter(affected_keys.facts)
        sum_exprs = (
            sum_or_zero(
                F.when(F.col("dataset") == dataset, F.col("cumulative_count"))
            ).alias(name)
            for dataset, name in zip(DATASETS, TOTALS)
        )
        country_days = (
            self._cells.read(
                lambda cells: affected_keys.join(cells.filter(pruning_filter), "semi")
            )
            .groupBy(*self._totals.key)
            .agg(
                *sum_exprs,
                F.count_distinct("province_state").alias("provinces_reporting"),
            )
        )
        self._totals.upsert(with_fatality_rate(country_days), batch_id)

    def read(self) -> DataFrame:
        return self._totals.read().withColumnRenamed("obs_date", "report_date")


class CorrectionAlerts(StreamJob):
    """Flag cells whose cumulative count is lower than that of the previous cell in the series.

    Each batch recomputes a series' alerts for every affected month and the next month with data. This
    also clears alerts resolved by a restatement or late data. A small index of each series' months
    identifies adjacent months across gaps of any length, so no other cells are read.
    """

    input_schema = COUNT_REPORTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._cells = _open_cell_table(spark, folder)
        months_schema = StructType(
            [*_SERIES_MONTH_SCHEMA, *build_schema(is_redone=BOOLEAN)]
        )
        alerts_schema = StructType([*_ALERTS_SCHEMA, _SERIES_MONTH_SCHEMA[MONTH]])
        self._months = KeyedTable(
            spark,
            f"{folder}/months",
            months_schema,
            _SERIES_MONTH_SCHEMA.names,
            fold_after=8,
        )
        self._alerts = MultiRowKeyedTable(
            spark, f"{folder}/alerts", alerts_schema, _SERIES_MONTH_SCHEMA.names
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cells.upsert(get_latest_reports(batch_df), batch_id)
        self._months.upsert(
            self._months_around(self._cells.written_at(batch_id)), batch_id
        )
        months = self._months.written_at(batch_id)
        pruning_filter = build_pruning_filter(months, day=MONTH)
        key_cols = _SERIES_MONTH_SCHEMA.names
        date_window = Window.partitionBy("dataset", *SERIES_KEY).orderBy("obs_date")
        decreases = (
            _with_month(
                self._cells.read(
                    lambda cells: cells.filter(pruning_filter).join(
                        months, key_cols, "semi"
                    )
                )
            )
            .withColumn("previous_date", F.lag("obs_date").over(date_window))
            .withColumn("previous_count", F.lag("cumulative_count").over(date_window))
            .withColumn(
                "new_count",
                increment(F.col("cumulative_count"), F.col("previous_count")),
            )
            .filter("new_count < 0")
        )
        recomputed_months = months.filter("is_redone")
        self._alerts.replace(
            recomputed_months,
            decreases.join(recomputed_months, key_cols, "semi"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop(MONTH)

    def _months_around(self, cells: DataFrame) -> DataFrame:
        """Return the months of `cells`, plus the previous and next known month in the same series for each."""
        key_cols = _SERIES_MONTH_SCHEMA.names
        reported_months = _with_month(cells).select(
            *key_cols, F.lit(True).alias("is_reported")
        )
        known_months = self._months.read(
            build_key_filter(cells.select("dataset", *SERIES_KEY))
        ).select(*key_cols, F.lit(False))
        months = (
            reported_months.union(known_months)
            .groupBy(*key_cols)
            .agg(F.bool_or("is_reported").alias("is_reported"))
        )
        month_window = Window.partitionBy("dataset", *SERIES_KEY).orderBy(MONTH)
        is_reported = F.col("is_reported")
        prev_reported = F.lag(is_reported).over(month_window)
        next_reported = F.lead(is_reported).over(month_window)
        return months.withColumns(
            {"is_redone": is_reported | prev_reported, "leads": next_reported}
        ).filter("is_redone OR leads")


def _with_month(cells: DataFrame) -> DataFrame:
    return cells.withColumn(MONTH, month_start("obs_date"))


def _open_cell_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/cells",
        _CURRENT_CELLS_SCHEMA,
        CELL_KEY,
        newest_by=PUBLICATION_ORDER,
        by_month=True,
    )
