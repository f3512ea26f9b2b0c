"""Shared fixtures: one local Spark session."""

from __future__ import annotations

import pytest

from pairmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "pairmill-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
