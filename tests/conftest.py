import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward_store import make_edge_case_tables
from tests.support.rows import write_store

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Use eight threads on any machine, and allow one task retry for tests that inject failures.
        SparkSession.builder.master("local[8, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        # The tests run thousands of tiny jobs, so compilation and class loading dominate runtime.
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins so joins are planned as they are for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_store(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_store(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(params=["sample_store", "awkward_store"])
def store(request):
    return request.getfixturevalue(request.param)
