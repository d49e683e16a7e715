"""Shared Spark session and sample data fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from ordermill.session import build_session
from tests.odd_tables import generate_edge_case_rows
from tests.support import write_source

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session with auto-broadcast disabled to mimic large tables, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def spread(spark):
    """Return a session with auto-broadcast and shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    return session


@pytest.fixture(scope="session")
def lenient(spark):
    """Return a session with ANSI mode off, so Spark does not raise on overflows or invalid casts."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_source(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_source(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))
