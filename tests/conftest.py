"""Shared fixtures for the Spark session and source data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse import ParquetSource
from tallyhouse.operators import sizing
from tallyhouse.session import local_session
from tests.shop import SourceBuilder, build_edge_case_source


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable size-based broadcast joins so queries are planned as if every table were large."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "TINY_BYTES", -1)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return build_edge_case_source(seed=7).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return SourceBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop():
    return SourceBuilder.stocked()


@pytest.fixture
def as_source(spark, tmp_path_factory):
    """Write a ``SourceBuilder``'s current rows to a new directory and open it as a source."""
    return lambda builder: ParquetSource(
        spark, builder.write(tmp_path_factory.mktemp("source"))
    )
