"""Tests for catalog tables, shared scratch storage and default session settings."""

import csv
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tallyhouse.schema import SOURCE_HEADER
from tallyhouse.session import default_settings
from tallyhouse.sources.scratch import checkpoint, materialize, get_scratch_root
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import table

# Stub for a cluster session with no shared checkpoint directory configured.
FAKE_CLUSTER_SESSION = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


def make_failing_df(spark):
    return spark.range(10).select(
        F.when(F.col("id") < 9, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )


def test_replace_table_is_atomic(spark, warehouse):
    table_name = f"{warehouse.raw}.numbers"
    warehouse.replace_table(table_name, spark.range(9))
    warehouse.replace_view(
        f"{warehouse.staging}.numbers", f"SELECT id FROM {table_name}"
    )
    warehouse.replace_table(table_name, spark.range(4))
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace_table(table_name, make_failing_df(spark))
    assert (
        spark.table(table_name).count()
        == spark.table(f"{warehouse.staging}.numbers").count()
        == 4
    )
    assert warehouse.replace_table(
        table_name, spark.range(2).toDF("other")
    ).columns == ["other"]


def test_recovers_dropped_table_from_last_successful_write(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "the team's data"), raw=f"raw_{uuid4().hex}"
    )
    table_name = f"{warehouse.raw}.numbers"
    for num_rows in (9, 4):
        warehouse.replace_table(table_name, spark.range(num_rows))
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace_table(table_name, make_failing_df(spark))
    spark.sql(f"DROP TABLE {table_name}")
    warehouse.recover_tables()
    assert spark.table(table_name).count() == 4


def test_writes_intermediate_results_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(monkeypatch, master):
    monkeypatch.setattr(FAKE_CLUSTER_SESSION.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(FAKE_CLUSTER_SESSION)


def test_default_settings_preserve_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None
