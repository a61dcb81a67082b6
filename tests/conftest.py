"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import create_duckdb_connection
from tests.messy import write_messy_tables
from timepoint.session import local_session_builder

# The tests run thousands of tiny jobs, which do not benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from the transit network's, since results must not depend on it."""
    session = (
        local_session_builder("timepoint-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def spread_out(settings):
    """Disable AQE partition coalescing and automatic broadcast joins so small data executes like large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory holding three weeks of data for a synthetic transit network."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample_sql(sample_dir):
    return create_duckdb_connection(sample_dir)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write a small transit dataset with nearly every kind of data quality issue and return its directory."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def messy_sql(messy_dir):
    return create_duckdb_connection(messy_dir)


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that injects a crash after ``after_writes`` table writes and asserts it occurs."""

    @contextmanager
    def simulate_crash(after_writes: int):
        original_save = DataFrameWriter.save
        write_counter = count(1)

        def save_then_fail(*args, **kwargs) -> None:
            original_save(*args, **kwargs)
            if next(write_counter) == after_writes:
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(DataFrameWriter, "save", save_then_fail)
            yield

    return simulate_crash
