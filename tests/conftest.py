"""Shared fixtures: a session-scoped Spark session and the sample data folder."""

from __future__ import annotations

import os

import pytest

from edgeloom.plans import adjacency
from edgeloom.session import build_session
from tests.settings import session_settings

pytest.register_assert_rewrite("tests.compare", "tests.quality")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("edgeloom tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force the large-input code paths: disable broadcast joins and split high-degree vertices."""
    monkeypatch.setattr(adjacency, "SHORTEST_SPLIT_LIST", 64)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
