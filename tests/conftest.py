"""Shared fixtures: one local Spark session and builders for test input."""

from __future__ import annotations

import os

import pytest

from chatsieve.schemas import ENVELOPE_FILE
from chatsieve.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "chatsieve-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def envelopes(spark, rows, topic="messages"):
    """Archive rows from ``(seq, value)`` pairs; ``value`` is bytes or None."""
    import datetime

    ts = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    data = [(seq, topic, 0, i, ts, b"k", value) for i, (seq, value) in enumerate(rows)]
    return spark.createDataFrame(data, ENVELOPE_FILE)
