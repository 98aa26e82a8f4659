"""Pair the separately published reports of confirmed cases and deaths as they arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import hours_since_epoch
from tallyhouse.functions.measures import holds
from tallyhouse.operators.skew import salted_join
from tallyhouse.schema import (
    COUNT_REPORTS_SCHEMA,
    DATASETS,
    DATE,
    BOOLEAN,
    SERIES_DAY_KEY,
    STRING,
    LONG,
    build_schema,
)
from tallyhouse.sources.monthly import build_pruning_filter
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import MultiRowKeyedTable
from tallyhouse.streaming.runner import StreamJob

_PAIR_KEY = ("confirmed_report_id", "deaths_report_id")
_PAIRS_SCHEMA = build_schema(
    confirmed_report_id=LONG,
    deaths_report_id=LONG,
    country_region=STRING,
    province_state=STRING,
    obs_date=DATE,
    cumulative_confirmed=LONG,
    cumulative_deaths=LONG,
    deaths_exceed=BOOLEAN,
)

_PAIRING_WINDOW_HOURS = 1


class MeasurePairs(StreamJob):
    """Join confirmed and deaths reports for the same series and day, published at most an hour apart.

    An unmatched report is written immediately, and its row is deleted when a match arrives.
    Spark's stream-stream outer join cannot do this: it requires a watermark, which drops late reports.
    Each batch commits two table versions: one for matched pairs and one for unmatched reports.
    """

    input_schema = COUNT_REPORTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Deduplicated report log; `arrival` is the ID of the batch in which a report first arrived.
        log_schema = StructType([*COUNT_REPORTS_SCHEMA, *build_schema(arrival=LONG)])
        self._log = MultiRowKeyedTable(
            spark, f"{folder}/reports", log_schema, ["report_id"], by_month=True
        )
        # `waited` names the dataset whose report arrived in an earlier batch than its match, if any.
        self._pairs = MultiRowKeyedTable(
            spark,
            f"{folder}/pairs",
            StructType([*_PAIRS_SCHEMA, *build_schema(waited=STRING)]),
            _PAIR_KEY,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        reports = batch_df.filter(F.col("dataset").isin(*DATASETS))
        prior_reports = materialize(
            self.logged_near(reports).filter(F.col("arrival") < batch_id),
            "earlier-reports",
        )
        unseen_reports = reports.distinct().join(prior_reports, "report_id", "anti")
        self._log.append(
            unseen_reports.withColumn("arrival", F.lit(batch_id).cast(LONG)), batch_id
        )
        new_reports = self._log.written_at(batch_id)
        self._pairs.append(
            _find_new_pairs(new_reports.unionByName(prior_reports), batch_id),
            2 * batch_id,
        )
        pairs = self._pairs.written_at(2 * batch_id)
        matched_ids = pairs.select(F.explode(F.array(*_PAIR_KEY)).alias("report_id"))
        stale_unmatched_keys = pairs.filter("waited IS NOT NULL").select(
            *(
                F.when(F.col("waited") == dataset, F.col(name)).alias(name)
                for dataset, name in zip(DATASETS, _PAIR_KEY)
            )
        )
        unmatched_rows = _to_unmatched_rows(
            new_reports.join(matched_ids, "report_id", "anti")
        )
        self._pairs.replace(
            stale_unmatched_keys.distinct(), unmatched_rows, 2 * batch_id + 1
        )

    def logged_near(self, reports: DataFrame) -> DataFrame:
        """Return possible duplicates or matches of `reports` from the log: same series-day, same or adjacent hour."""
        lookup_keys = reports.select(
            *SERIES_DAY_KEY, _explode_hour_buckets().alias("hour")
        ).distinct()
        logged_reports = self._log.read(
            lambda df: df.filter(build_pruning_filter(reports))
        )
        return (
            logged_reports.withColumn("hour", hours_since_epoch("published_at"))
            .join(lookup_keys, lookup_keys.columns, "semi")
            .drop("hour")
        )

    def read(self) -> DataFrame:
        return self._pairs.read().select(*_PAIRS_SCHEMA.names)


def _explode_hour_buckets() -> Column:
    hour = hours_since_epoch("published_at")
    return F.explode(
        F.sequence(hour - _PAIRING_WINDOW_HOURS, hour + _PAIRING_WINDOW_HOURS)
    )


def _find_new_pairs(reports: DataFrame, batch_id: int) -> DataFrame:
    """Return the pairs of logged reports in which at least one report arrived in this batch.

    The join key includes whether the confirmed report is new, and old ones match only new deaths reports,
    so two old reports are never joined. The key also includes the hour bucket, and hot keys are salted.
    """

    def build_join_side(
        dataset: str, hour: Column, confirmed_is_new: Column
    ) -> DataFrame:
        report = F.struct(
            "report_id", "published_at", "cumulative_count", "arrival"
        ).alias(dataset)
        dataset_reports = reports.filter(F.col("dataset") == dataset).withColumn(
            "hour", hour
        )
        return dataset_reports.select(
            *SERIES_DAY_KEY, "hour", confirmed_is_new.alias("confirmed_is_new"), report
        )

    is_new = F.col("arrival") == batch_id
    confirmed = build_join_side("confirmed", hours_since_epoch("published_at"), is_new)
    deaths = build_join_side(
        "deaths",
        _explode_hour_buckets(),
        F.explode(F.when(is_new, F.lit([True, False])).otherwise(F.lit([True]))),
    )
    candidate_pairs = salted_join(
        confirmed,
        deaths,
        confirmed.columns[:-1],
        deal_by=F.xxhash64("confirmed.report_id"),
    )
    return candidate_pairs.filter(
        f"abs(confirmed.published_at - deaths.published_at) <= INTERVAL {_PAIRING_WINDOW_HOURS} HOUR"
    ).select(
        *(
            F.col(f"{dataset}.report_id").alias(f"{dataset}_report_id")
            for dataset in DATASETS
        ),
        *SERIES_DAY_KEY,
        *(
            F.col(f"{dataset}.cumulative_count").alias(f"cumulative_{dataset}")
            for dataset in DATASETS
        ),
        holds(F.expr("deaths.cumulative_count > confirmed.cumulative_count")).alias(
            "deaths_exceed"
        ),
        F.coalesce(
            *(
                F.when(F.col(f"{dataset}.arrival") < batch_id, dataset)
                for dataset in DATASETS
            )
        ).alias("waited"),
    )


def _to_unmatched_rows(reports: DataFrame) -> DataFrame:
    """Add the pair columns to unmatched reports, with nulls for the missing side."""
    columns = {"deaths_exceed": F.lit(False), "waited": F.lit(None).cast(STRING)}
    for dataset in DATASETS:
        matches_dataset = F.col("dataset") == dataset
        columns[f"{dataset}_report_id"] = F.when(matches_dataset, F.col("report_id"))
        columns[f"cumulative_{dataset}"] = F.when(
            matches_dataset, F.col("cumulative_count")
        )
    return reports.withColumns(columns)
