"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pricewright.session import start_session
from tests.support.odd_tables import EDGE_CASE_TABLES
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        "pricewright tests",
        {
            # Retry failed tasks once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return a data directory with a few hundred products."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return a data directory with a few thousand products, enough to evaluate a model."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of handwritten edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(EDGE_CASE_TABLES, ())
    )


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small tables: no broadcasts and many partitions."""
    settings = {
        "spark.pricewright.broadcastBytes": "0",
        "spark.pricewright.rowsPerGroup": "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def as_a_large_catalog(spark: SparkSession) -> Iterator[None]:
    """Force models to share training passes on small datasets, as they do on very large ones."""
    spark.conf.set("spark.pricewright.rowsPerTreeTask", "1")
    yield
    spark.conf.unset("spark.pricewright.rowsPerTreeTask")
