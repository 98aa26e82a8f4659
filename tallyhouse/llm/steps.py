"""Materialize job steps to shared storage, so that losing an executor only affects the current step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import default_settings
from tallyhouse.sources.scratch import new_scratch_path

Materializer = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    # A step's shuffle files are never read again once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Writers buffer a whole row group in memory, and readers cannot split one.
_ROW_GROUP_BYTES = 32 << 20


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to Parquet and read it back. The files are kept because the returned DataFrame depends on them."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def interim_steps(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like `materialize_to_parquet` for results only needed inside the `with` block.

    Results are written to a new scratch directory that is deleted on exit.
    """
    scratch_dir = new_scratch_path(spark, purpose)
    step_ids = count()
    try:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{next(step_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, _WRITE_CONF):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
