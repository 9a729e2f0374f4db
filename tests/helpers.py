"""Small frames built by the tests."""

import datetime as dt
import os

import pytest

from pyspark.sql import types as T

from aqflow import config

READING_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("ts", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in config.MEASURES])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def readings(spark, rows: list[dict]):
    """Readings from dicts holding station_id, ts (text) and any measures (others NULL)."""
    full = []
    for r in rows:
        full.append(tuple([r.get("station_id", 1), ts(r["ts"])] + [r.get(m) for m in config.MEASURES]))
    return spark.createDataFrame(full, READING_SCHEMA)


def tables_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path
