from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from ledgerflow.sinks import JdbcTable, ParquetTable
from tests import odd_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session, so every test also checks independence from the session time zone."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir} -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def snapshot_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample snapshot {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return snapshot_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return snapshot_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_snapshot.write(tmp_path_factory.mktemp("odd snapshot [1]"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request, spark):
    """Parametrize over snapshots. The edge-case snapshot disables auto-broadcast joins to mimic a large dataset."""
    if request.param == "odd_dir":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark):
    """Force shuffle joins and multiple tasks per shuffle, so small inputs execute like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def database() -> str:
    """Return the JDBC URL of an in-memory database embedded in the Spark process (no server or open port)."""
    return "jdbc:derby:memory:ledger;create=true"


@pytest.fixture
def parquet_table(tmp_path):
    return lambda: ParquetTable(str(tmp_path / f"table [{uuid.uuid4().hex[:8]}]"))


@pytest.fixture(params=["parquet", "jdbc"])
def new_table(request, parquet_table, database):
    """Return a factory for tables that do not exist yet, parametrized over Parquet and JDBC."""
    return (
        parquet_table
        if request.param == "parquet"
        else lambda: JdbcTable(database, f"t{uuid.uuid4().hex[:8]}")
    )
