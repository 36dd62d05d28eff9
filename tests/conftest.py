"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import SparkSession

from changeflow.sources.topics import TOPIC_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("changeflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="changeflow-test-")


T0 = datetime(2026, 3, 1, 0, 0, 0, tzinfo=timezone.utc)


def topic_rows(topic: str, values, partition: int = 0, start_offset: int = 0, keys=None, step_seconds: int = 1):
    """Topic records built by a test: one per value, consecutive offsets and broker times."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, (dict, list)):
            v = json.dumps(v)
        raw = None if v is None else v.encode("utf-8")
        key = None if keys is None or keys[i] is None else keys[i].encode("utf-8")
        rows.append((topic, partition, start_offset + i, T0 + timedelta(seconds=step_seconds * i), key, raw))
    return rows


def topic_frame(spark, rows):
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
