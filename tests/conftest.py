"""Shared pytest fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playstar.sources.jdbc import Database, session_database
from playstar.sources.scratch import CHECKPOINT_SETTING
from playstar.sources.warehouse import Warehouse
from tests import made_up

# The tests run thousands of tiny jobs, which end before the JVM's optimizing compiler pays off.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


class DataFolders(dict):
    """Map dataset names to directories, resolving generated datasets lazily from TEST_DATA_DIR."""

    def __missing__(self, scale: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            raise RuntimeError(f"Set TEST_DATA_DIR to the folder that holds {scale}.")
        return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def far_spark(spark) -> SparkSession:
    """Return a non-UTC session with auto broadcast joins disabled to simulate very large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return dataset directories, keyed by scale factor or by 'awkward', 'skewed' or 'empty'."""
    dataset_dirs = DataFolders()
    datasets = {
        "awkward": made_up.edge_case_tables(),
        "skewed": made_up.skewed_tables(),
        "empty": {},
    }
    for name, tables in datasets.items():
        dataset_dirs[name] = made_up.write_tables(tmp_path_factory.mktemp(name), tables)
    return dataset_dirs


@pytest.fixture(scope="module")
def side_by_side() -> Iterator[ThreadPoolExecutor]:
    """Yield a thread pool to run Spark jobs concurrently, since each leaves most cores idle."""
    pool = ThreadPoolExecutor(7)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, (tmp_path / "warehouse").as_uri())


@pytest.fixture
def database(spark) -> Iterator[Database]:
    with session_database(spark) as embedded_db:
        yield embedded_db
