"""Monitor the data quality of the report stream by publication hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import hour_start
from tallyhouse.operators.skew import deduplicate_within_batches
from tallyhouse.schema import (
    COUNT_REPORTS_SCHEMA,
    TIMESTAMP_NTZ,
    STRING,
    LONG,
    build_schema,
)
from tallyhouse.sources.versioned import KeyedTable
from tallyhouse.streaming.runner import StreamJob

_HOURLY_QUALITY_SCHEMA = build_schema(
    hour_start=TIMESTAMP_NTZ,
    dataset=STRING,
    report_count=LONG,
    null_reports=LONG,
    negative_reports=LONG,
    late_reports=LONG,
)


class HourlyQuality(StreamJob):
    """Count total, withdrawn (null), negative and late reports per dataset and publication hour.

    Spark's state store holds the IDs seen so far and the counters, so a batch reads no stored table.
    """

    input_schema = COUNT_REPORTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = KeyedTable(
            spark, f"{folder}/hours", _HOURLY_QUALITY_SCHEMA, ["hour_start", "dataset"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_within_batches(
                stream.select(
                    "report_id",
                    "published_at",
                    "dataset",
                    "obs_date",
                    "cumulative_count",
                )
            )
            .dropDuplicates(["report_id"])
            .groupBy(hour_start("published_at").alias("hour_start"), "dataset")
            .agg(
                F.count("*").alias("report_count"),
                F.count_if(F.col("cumulative_count").isNull()).alias("null_reports"),
                F.count_if(F.col("cumulative_count") < 0).alias("negative_reports"),
                F.count_if(
                    F.date_diff(F.to_date("published_at"), "obs_date") > 1
                ).alias("late_reports"),
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._hours.has(batch_id):
            # Spark commits state while evaluating a batch, so force evaluation of a retried batch too.
            batch_df.write.format("noop").mode("append").save()
        self._hours.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()
