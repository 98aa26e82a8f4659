"""Incrementally merge reports into the raw table and the country mart, avoiding a full reload.

Callers assign each batch a version, starting at 1. Versions that are already committed are skipped,
so an interrupted run can be resumed by rerunning it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.measures import holds, coalesce_zero, sum_or_zero
from tallyhouse.operators.daily import aggregate_daily_totals
from tallyhouse.operators.increments import with_increments
from tallyhouse.operators.marts import with_indicators
from tallyhouse.operators.reports import latest_report_for
from tallyhouse.schema import (
    COUNTRY_MART_SCHEMA,
    DATASETS,
    DATE,
    BOOLEAN,
    INCREMENTS,
    TIMESTAMP_NTZ,
    MEASURES,
    DOUBLE,
    SERIES_KEY,
    SERIES_DAY_KEY,
    STRING,
    TOTALS,
    LONG,
    build_schema,
)
from tallyhouse.sources.monthly import build_pruning_filter
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import (
    KeyedTable,
    MultiRowKeyedTable,
    build_key_filter,
)

_KEY_SCHEMA = build_schema(country_region=STRING, province_state=STRING, obs_date=DATE)
# A row is `at_edge` unless its series has rows on the day before and the day after.
_METRICS_SCHEMA = build_schema(
    **dict.fromkeys(TOTALS, LONG),
    **dict.fromkeys(INCREMENTS, DOUBLE),
    is_data_correction=BOOLEAN,
    at_edge=BOOLEAN,
)
# A report can change the adjacent rows, whose metrics in turn depend on their own neighbours.
_MARGIN_DAYS = 2
# Days near reports are tracked in a bitmap, with one word per series hash bucket and 64-day period. Period indices
# wrap around, so at most about a million words are broadcast regardless of the number of series and days.
_SERIES_BUCKETS = 1 << 17
_PERIODS = 8

# Lineage stored with each row that a merge writes: its initially loaded totals, the reports that have
# since overridden them, and the metrics of the row it replaced.
_REPORT_SCHEMA = build_schema(
    published_at=TIMESTAMP_NTZ, report_id=LONG, cumulative_count=LONG
)
_LINEAGE_SCHEMA = build_schema(
    loaded=build_schema(**dict.fromkeys(TOTALS, LONG)),
    confirmed_report=_REPORT_SCHEMA,
    deaths_report=_REPORT_SCHEMA,
    replaced=_METRICS_SCHEMA,
)


class MergedTable:
    """The raw table with one row per series and day, into which reports can be merged in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType(
            [
                *_KEY_SCHEMA,
                *_METRICS_SCHEMA,
                *build_schema(change_kind=STRING),
                *_LINEAGE_SCHEMA,
            ]
        )
        self._table = KeyedTable(
            spark, folder, schema, SERIES_DAY_KEY, by_month=True, set_apart="at_edge"
        )

    def start(self, raw: DataFrame) -> None:
        """Write the initial load, deduplicating each series and day to its maximum totals."""
        initial_rows = _with_derived_metrics(
            aggregate_daily_totals(raw).withColumnRenamed("report_date", "obs_date")
        )
        self._table.start(initial_rows.withColumn("change_kind", F.lit("unchanged")))

    def merge(self, reports: DataFrame, version: int) -> None:
        """Upsert the reported totals, and recompute the increment of the row that follows each.

        Only the reports' monthly partitions and the `at_edge` rows are read. They are filtered before the shuffle,
        and only rows that may have changed are written.
        """
        if self._table.has(version):
            return
        updates = materialize(_get_daily_updates(reports), "offered-totals")
        pruning_filter = build_pruning_filter(updates, margin_days=_MARGIN_DAYS)
        stored = self._table.read(
            lambda df: _get_neighbouring_rows(
                updates, _prefilter_stored_rows(updates, df.filter(pruning_filter))
            )
        )
        merged = _resolve_totals(
            _merge_lineage(
                stored.unionByName(updates, allowMissingColumns=True).repartition(
                    *SERIES_KEY
                )
            )
        )
        is_no_longer_edge = (
            F.lead("reported").over(_series_window())
            & F.col("replaced.at_edge")
            & ~F.col("at_edge")
        )
        is_affected = holds(
            F.col("reported")
            | F.lag("reported").over(_series_window())
            | is_no_longer_edge
        )
        self._table.upsert(
            merged.withColumn("affected", is_affected).filter("affected"), version
        )

    def moves(self, version: int) -> DataFrame:
        """Return the deltas of every measure and of `corrected_rows` for each row written at `version`."""
        written = self._table.written_at(version)
        previous_flag = coalesce_zero(F.col("replaced.is_data_correction").cast(LONG))
        return written.select(
            *SERIES_DAY_KEY,
            *(
                (coalesce_zero(name) - coalesce_zero(f"replaced.{name}")).alias(name)
                for name in MEASURES
            ),
            (F.col("is_data_correction").cast(LONG) - previous_flag).alias(
                "corrected_rows"
            ),
        )

    def read(self) -> DataFrame:
        """Read the full table; `change_kind` compares each row with the initial load."""
        return self._table.read().select(
            *SERIES_DAY_KEY, *MEASURES, "is_data_correction", "change_kind"
        )


class IncrementalMart:
    """An incrementally maintained country mart that matches a full rebuild from the merged table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._locations = MergedTable(spark, f"{folder}/locations")
        # Store a count of corrected rows because, unlike the mart's boolean flag, it can be decremented.
        schema = StructType([*COUNTRY_MART_SCHEMA, *build_schema(corrected_rows=LONG)])
        self._countries = MultiRowKeyedTable(
            spark, f"{folder}/countries", schema, ["country_region"]
        )

    def start(self, raw: DataFrame) -> None:
        """Write the initial load and its mart."""
        self._locations.start(raw)
        self._countries.append(_build_mart(self._moves(0)), version=0)

    def apply(self, reports: DataFrame, version: int) -> None:
        """Merge reports, and apply the resulting deltas to the aggregates of the affected countries."""
        if self._countries.has(version):
            return
        self._locations.merge(reports, version)
        deltas = materialize(
            _aggregate_by_country(self._moves(version)), "country-moves"
        )
        affected_countries = deltas.select("country_region").distinct()
        stored = self._countries.read(build_key_filter(affected_countries)).select(
            *deltas.columns
        )
        self._countries.replace(
            affected_countries, _build_mart(deltas.unionByName(stored)), version
        )

    def read(self) -> DataFrame:
        """Read the stored mart."""
        return self._countries.read().select(*COUNTRY_MART_SCHEMA.names)

    def _moves(self, version: int) -> DataFrame:
        return (
            self._locations.moves(version)
            .drop("province_state")
            .withColumnRenamed("obs_date", "report_date")
        )


def preview_merge(raw: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the totals, increments and flags a `MergedTable` would hold after merging `reports`. Nothing is written."""
    loaded = aggregate_daily_totals(raw).withColumnRenamed("report_date", "obs_date")
    joined = loaded.join(
        _get_daily_updates(reports), [*SERIES_DAY_KEY], "full"
    ).withColumn("loaded", F.struct(*TOTALS))
    return _resolve_totals(joined).select(
        *SERIES_DAY_KEY, *MEASURES, "is_data_correction"
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("obs_date")


def _with_derived_metrics(totals: DataFrame) -> DataFrame:
    """Add increments and flags derived from the totals of each row and its neighbours."""
    previous_totals = {
        f"previous_{dataset}": F.lag(name).over(_series_window())
        for dataset, name in zip(DATASETS, TOTALS)
    }
    span_days = F.date_diff(
        F.lead("obs_date").over(_series_window()),
        F.lag("obs_date").over(_series_window()),
    )
    return with_increments(
        totals.withColumns({**previous_totals, "at_edge": ~span_days.eqNullSafe(2)})
    )


def _get_daily_updates(reports: DataFrame) -> DataFrame:
    """Return one row per series and day, flagged as `reported`, with the latest report for each dataset."""
    latest_reports = (
        latest_report_for(name).alias(f"{name}_report") for name in DATASETS
    )
    valid_reports = reports.filter(F.col("dataset").isin(*DATASETS))
    return (
        valid_reports.groupBy(*SERIES_DAY_KEY)
        .agg(*latest_reports)
        .withColumn("reported", F.lit(True))
    )


def _prefilter_stored_rows(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep stored rows that are `at_edge` or near an update, without shuffling them. May return false positives."""

    def word_index(day: Column) -> Column:
        return F.pmod(F.xxhash64(*SERIES_KEY), _SERIES_BUCKETS) * _PERIODS + F.pmod(
            F.shiftright(day, 6), _PERIODS
        )

    def bit_mask(day: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast(LONG), F.pmod(day, 64))

    epoch_day = F.unix_date("obs_date")
    nearby_day = F.col("near")
    exploded = updates.withColumn(
        "near",
        F.explode(F.sequence(epoch_day - _MARGIN_DAYS, epoch_day + _MARGIN_DAYS)),
    )
    bitmap = exploded.groupBy(word_index(nearby_day).alias("word")).agg(
        F.bit_or(bit_mask(nearby_day)).alias("marks")
    )
    joined = stored.join(
        F.broadcast(bitmap), word_index(epoch_day) == F.col("word"), "left"
    )
    return joined.filter(
        F.col("at_edge") | (F.col("marks").bitwiseAND(bit_mask(epoch_day)) != 0)
    ).drop(*bitmap.columns)


def _get_neighbouring_rows(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return stored rows covering each updated day, its neighbours, and the days adjacent to those.

    A neighbour is either one day away or at the edge of a gap, so no sort is needed to find it. A stale version
    of a row that is no longer `at_edge` may pass the filter, but such a row is never the neighbour of an update.
    """
    same_series = (F.expr(f"stored.{name} = offered.{name}") for name in SERIES_KEY)
    is_near = F.expr(
        f"at_edge OR abs(date_diff(stored.obs_date, offered.obs_date)) <= {_MARGIN_DAYS}"
    )
    return stored.alias("stored").join(
        updates.alias("offered"), [*same_series, is_near], "semi"
    )


def _merge_lineage(df: DataFrame) -> DataFrame:
    """Merge each day's stored row and update, either of which may be missing, keeping the latest reports."""
    loaded = F.when(F.col("change_kind") == "unchanged", F.struct(*TOTALS)).otherwise(
        F.col("loaded")
    )
    replaced = F.when(F.col("reported").isNull(), F.struct(*_METRICS_SCHEMA.names))
    grouped = df.withColumns({"loaded": loaded, "replaced": replaced}).groupBy(
        *SERIES_DAY_KEY
    )
    return grouped.agg(
        *(F.max(name).alias(name) for name in (*_LINEAGE_SCHEMA.names, "reported"))
    )


def _resolve_totals(lineage: DataFrame) -> DataFrame:
    """Take each total from its report, or the initial load if it has none. Add increments, flags and `change_kind`."""
    totals = {}
    for dataset, name in zip(DATASETS, TOTALS):
        report = F.col(f"{dataset}_report")
        totals[name] = F.when(report.isNull(), F.col("loaded")[name]).otherwise(
            report["cumulative_count"]
        )
    change_kind = (
        F.when(F.col("loaded").isNull(), "inserted")
        .when(F.col("loaded") == F.struct(*TOTALS), "unchanged")
        .otherwise("updated")
    )
    return _with_derived_metrics(lineage.withColumns(totals)).withColumn(
        "change_kind", change_kind
    )


def _aggregate_by_country(df: DataFrame) -> DataFrame:
    sums = (sum_or_zero(name).alias(name) for name in (*MEASURES, "corrected_rows"))
    return df.groupBy("report_date", "country_region").agg(*sums)


def _build_mart(df: DataFrame) -> DataFrame:
    return with_indicators(
        _aggregate_by_country(df).withColumn(
            "had_data_correction", F.col("corrected_rows") > 0
        )
    )
