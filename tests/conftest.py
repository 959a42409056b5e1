"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tagpulse.operators import skew
from tagpulse.scratch import scratch_scope
from tagpulse.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def session() -> Iterator[SparkSession]:
    """Yield a Spark session whose time zone is deliberately far from UTC, which Python uses for naive datetimes."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tagpulse-tests", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    """Yield the shared session and clean up the test's scratch tables on teardown."""
    with scratch_scope():
        yield session


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-input code paths on small data: many partitions, shuffle joins and salted keys."""
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 5)
    monkeypatch.setattr(skew, "LANES", 4)
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
