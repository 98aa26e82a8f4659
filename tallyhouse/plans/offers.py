"""Load string-typed input rows, using either a batch-level quality gate or row-level quarantine."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import SkewAwareLookup
from tallyhouse.quality.conform import convert
from tallyhouse.quality.gate import split_rows, verdicts
from tallyhouse.schema import (
    CLEAN_TABLE_SCHEMA,
    BOOLEAN,
    DOUBLE,
    STRING,
    LONG,
    build_schema,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import KeyedTable, MultiRowKeyedTable
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_BATCH_KEY = ("target_id", "batch_id")
_GATE_RESULTS_SCHEMA = build_schema(
    target_id=LONG,
    batch_id=LONG,
    row_count=LONG,
    total_cases=LONG,
    pass_rate=DOUBLE,
    passed=BOOLEAN,
)
_ROWS_SCHEMA = StructType(
    [
        *build_schema(row_id=LONG, batch_id=LONG, target_id=LONG),
        *CLEAN_TABLE_SCHEMA,
        *build_schema(remarks=STRING),
    ]
)


class GatedTargets:
    """Target tables keyed by `target_id`, each holding its latest batch that passed the quality gate."""

    def __init__(self, spark: SparkSession, folder: str):
        self._verdicts = KeyedTable(
            spark, f"{folder}/verdicts", _GATE_RESULTS_SCHEMA, _BATCH_KEY
        )
        self._targets = MultiRowKeyedTable(
            spark, f"{folder}/targets", _ROWS_SCHEMA, ["target_id"]
        )

    def offer(self, batches: DataFrame) -> DataFrame:
        """Validate the batches, overwrite each target with its latest passing batch, and return the gate results.

        Targets with no passing batch are left unchanged, and superseded batches are never written.
        Gate results are committed last, so an interrupted call is safe to retry.
        """
        gate_results = materialize(
            verdicts(batches, _BATCH_KEY).select(*_GATE_RESULTS_SCHEMA.names),
            "verdicts",
        )
        latest_passing = SkewAwareLookup(
            _get_latest_passing_batches(gate_results, self._verdicts.read()), _BATCH_KEY
        )
        self._targets.replace(
            latest_passing.facts,
            convert(latest_passing.join(batches, "semi")),
            self._targets.last_version() + 1,
        )
        self._verdicts.upsert(gate_results, self._verdicts.last_version() + 1)
        if failed_count := gate_results.filter("NOT passed").count():
            log.warning(
                "%d batches failed the gate and left their targets as they were",
                failed_count,
            )
        return gate_results

    def contents(self) -> DataFrame:
        """Return the stored rows of all targets."""
        return self._targets.read()

    def refused_batches(self) -> DataFrame:
        """Return the gate results of all batches that have failed so far."""
        return self._verdicts.read().filter(~F.col("passed"))


def load_with_quarantine(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the `accepted_rows` and `quarantined_rows` tables, and return the quarantined rows."""
    accepted, quarantined = split_rows(df)
    warehouse.replace_table(f"{warehouse.raw}.accepted_rows", accepted)
    return warehouse.replace_table(f"{warehouse.raw}.quarantined_rows", quarantined)


def _get_latest_passing_batches(
    new_results: DataFrame, previous_results: DataFrame
) -> DataFrame:
    """Return the key of each target's latest passing batch, if that batch is in `new_results`."""
    return (
        new_results.withColumn("offered_id", F.col("batch_id"))
        .unionByName(previous_results, allowMissingColumns=True)
        .filter("passed")
        .groupBy("target_id")
        .agg(
            F.max("batch_id").alias("batch_id"), F.max("offered_id").alias("offered_id")
        )
        .filter("batch_id = offered_id")
        .select(*_BATCH_KEY)
    )
