"""Shared fixtures: the Spark session, sample and synthetic data directories, and Spark config overrides."""

import os
from pathlib import Path

import pytest

from lanewise.session import build_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "lanewise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with DST to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write_data_dir(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    """Return each data directory in turn: the sample tables, then synthetic ones with nulls, ties and hot keys."""
    if request.param == "sample":
        return str(request.getfixturevalue("sample_root") / "sf0.01")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
