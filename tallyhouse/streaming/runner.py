"""Run a streaming job over a directory of incoming Parquet files.

Late reports must not be dropped, so there is no watermark. Every job versions its output by
micro-batch ID (see `sources.versioned`). After a failure, Spark retries the batch with the
same ID and rows, and the tables skip versions that are already committed, which gives
exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.ordering import quantile_bucket
from tallyhouse.session import default_settings
from tallyhouse.sources.files import list_names, move
from tallyhouse.sources.scratch import new_scratch_path

# Without a watermark, state is never evicted, so keep it on disk and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for micro-batch jobs that store their tables and checkpoint in `folder`."""

    input_schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations that run in the streaming query and use Spark's state store. No-op by default."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with the new and changed rows of one prepared micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored result."""


def start_stream(
    job: StreamJob,
    inbox: str,
    max_batch_bytes: int | None = None,
    **trigger: str | bool,
) -> StreamingQuery:
    """Start or resume a job on the files under `inbox`. `trigger` is passed to the stream writer."""
    reader = job.spark.readStream.schema(job.input_schema).option(
        "recursiveFileLookup", True
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # By default the file source ignores files that are a week older than the newest one.
    stream = job.prepare(reader.option("maxFileAge", "36500d").parquet(inbox))
    writer = stream.writeStream.outputMode("update").foreachBatch(job.absorb)
    with default_settings(job.spark, _ROCKSDB_STATE_CONFIG):
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{job.folder}/progress"
        )


def replay(
    job: StreamJob, history: DataFrame, arrival_order: Column, num_batches: int = 4
) -> DataFrame:
    """Backfill a new job by replaying a stored table in batches ordered by `arrival_order`, and return its result.

    The stream is stopped after half of the batches and resumed from its checkpoint, so
    the backfill also verifies that the job can recover in this environment.
    """
    replay_dir = new_scratch_path(job.spark, "replay")
    batched_history = history.withColumn(
        "delivery", quantile_bucket(history, arrival_order, num_batches)
    )
    batched_history.write.partitionBy("delivery").parquet(f"{replay_dir}/waiting")
    partitions = [
        name
        for name in list_names(job.spark, f"{replay_dir}/waiting")
        if name.startswith("delivery=")
    ]
    midpoint = len(partitions) // 2
    for run_partitions in filter(None, (partitions[:midpoint], partitions[midpoint:])):
        query = start_stream(job, f"{replay_dir}/inbox/*")
        try:
            for name in run_partitions:
                move(
                    job.spark,
                    f"{replay_dir}/waiting/{name}",
                    f"{replay_dir}/inbox/{name}",
                )
                query.processAllAvailable()
        finally:
            query.stop()
    return job.read()
