"""Shared fixtures for the Spark session and input data directories."""

import os
from uuid import uuid4

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.default.parallelism": "8",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir}",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_real_database(monkeypatch):
    monkeypatch.delenv("WAREHOUSE_URL", raising=False)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def data_dir(request) -> str:
    """Resolve one of the data directory fixtures above by name, for indirectly parametrized tests."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.for_job(spark, f"test_{uuid4().hex[:8]}")


@pytest.fixture
def stored_steps(spark, monkeypatch) -> list:
    """Capture every DataFrame that is written or checkpointed during the test."""
    captured_dfs = []
    dataframe_cls = type(spark.range(0))

    def spy_on(method):
        def wrapper(df, *args):
            captured_dfs.append(df)
            return method(df, *args)

        return wrapper

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_on(dataframe_cls.checkpoint))
    monkeypatch.setattr(
        dataframe_cls, "write", property(spy_on(dataframe_cls.write.fget))
    )
    return captured_dfs


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
