"""Shared fixtures: the Spark session, sample datasets and small synthetic test tables."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest

from feedpulse.operators.joins import BROADCAST_THRESHOLD_KEY
from feedpulse.session import build_session
from tests.builders import edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "feedpulse tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use an unusual UTC offset with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    previous_settings = []

    def set_conf(key: str, value: object) -> None:
        previous_settings.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(previous_settings):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Disable broadcast joins and partition coalescing so that small inputs exercise the large-input code paths."""
    configure(BROADCAST_THRESHOLD_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture(scope="session")
def recent_dir(tmp_path_factory) -> str:
    """Write the edge-case logs from 13 June onward, to verify that a job does not depend on earlier data."""
    logs = {
        name: [row for row in rows if row["ts"] >= datetime(2022, 6, 13)]
        for name, rows in edge_case_tables().items()
        if name.endswith("_actions")
    }
    return write_tables(tmp_path_factory.mktemp("recent"), **logs)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
