"""Ingest a stream of downloaded snapshot files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.locations import STANDARD_ALIASES, Aliases, standardize_names
from tallyhouse.operators.skew import SkewAwareLookup, repartition_for_expansion
from tallyhouse.schema import (
    DATASETS,
    DATE,
    TIMESTAMP_NTZ,
    SNAPSHOT_FILES_SCHEMA,
    STRING,
    LONG,
    build_schema,
)
from tallyhouse.sources.snapshots import (
    FEED_DATASET_KEY,
    get_latest_file_ids,
    read_cells,
    with_header,
)
from tallyhouse.sources.versioned import MultiRowKeyedTable, build_key_filter
from tallyhouse.streaming.runner import StreamJob

_FILE_TYPES = {"feed_id": LONG, "dataset": STRING, "file_id": LONG}
_ARRIVALS_SCHEMA = build_schema(**_FILE_TYPES, landed_at=TIMESTAMP_NTZ, refusal=STRING)
_ROWS_SCHEMA = build_schema(
    **_FILE_TYPES,
    province_state=STRING,
    country_region=STRING,
    obs_date=DATE,
    cumulative_count=LONG,
)


class SnapshotRefresh(StreamJob):
    """Fully refresh the long-format rows of each feed and dataset whenever a newer readable file arrives.

    Every file's header is validated; its data lines are parsed only if no newer readable file has arrived.
    Redelivered files are ignored.
    """

    input_schema = SNAPSHOT_FILES_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, aliases: Aliases = STANDARD_ALIASES
    ):
        super().__init__(spark, folder)
        self._aliases = aliases
        self._arrivals = MultiRowKeyedTable(
            spark, f"{folder}/arrivals", _ARRIVALS_SCHEMA, ["file_id"]
        )
        self._rows = MultiRowKeyedTable(
            spark, f"{folder}/rows", _ROWS_SCHEMA, FEED_DATASET_KEY
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        rejection_reason = F.when(
            F.col("dataset").isin(*DATASETS), F.col("problem")
        ).otherwise("unknown_dataset")
        metadata = (
            with_header(batch_df)
            .withColumn("refusal", rejection_reason)
            .select(*_ARRIVALS_SCHEMA.names)
            .distinct()
        )
        self._arrivals.append(
            metadata.join(self._arrivals.read(), "file_id", "anti"), batch_id
        )
        new_files = self._arrivals.written_at(batch_id).select(*_FILE_TYPES)
        candidate_files = self._arrivals.read(
            build_key_filter(new_files.select(*FEED_DATASET_KEY).distinct())
        )
        latest_ids = get_latest_file_ids(candidate_files.filter("refusal IS NULL"))
        refresh_lookup = SkewAwareLookup(
            new_files.join(latest_ids, "file_id", "semi"), ["file_id"]
        )
        files = repartition_for_expansion(
            refresh_lookup.join(batch_df, "semi"), "file_id"
        ).dropDuplicates(["file_id"])
        self._rows.replace(
            refresh_lookup.facts,
            standardize_names(read_cells(files), self._aliases),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._rows.read()

    def refused_files(self) -> DataFrame:
        """Return the files rejected for an invalid header or unknown dataset, with the reason in `refusal`."""
        return self._arrivals.read().filter(F.col("refusal").isNotNull())
