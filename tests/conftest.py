"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tests import samples
from tillhouse.session import SMALL_DATA_SETTINGS, build_session, session_settings
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **SMALL_DATA_SETTINGS,
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tillhouse-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_dir():
    """Return the data directory with 8,000 staged rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the data directory with 80,000 staged rows, for estimates that need a large sample."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a small edge-case data directory with many nulls, ties, duplicates and malformed records."""
    return samples.write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to exercise large-scale query plans on small data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
