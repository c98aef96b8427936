"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridfence.session import overridden
from gridfence.sources.location import Location
from gridfence.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.tables import LARGE_DATA_SETTINGS, write_tables

# Thousands of tiny jobs run faster without the optimising (C2) JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session whose time zone has a large, fractional-hour UTC offset."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_JVM_OPTIONS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.ui.retainedExecutions", "20")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: disable broadcast joins and split every hot key."""
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def warehouse_with(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from lists of rows. Omitted tables are empty."""

    def make_warehouse(**tables):
        input_dir = write_tables(tmp_path_factory.mktemp("warehouse"), **tables)
        return Warehouse(spark, input_dir, f"{input_dir}/store")

    return make_warehouse
