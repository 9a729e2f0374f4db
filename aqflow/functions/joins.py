"""Joins of a large table to a dimension whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Dimension rows (files, stations, registry entries) a broadcast may carry.
BROADCAST_MAX_ROWS = 2_000_000


def dimension(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for the build side of a join: broadcast when its row count is at most
    ``max_rows``, otherwise a shuffled hash join that still builds on this side.

    Counting first keeps Spark from broadcasting the other, larger side when its
    size estimate is off, and keeps a grown dimension out of executor memory.
    """
    return df.hint("broadcast") if df.count() <= max_rows else df.hint("shuffle_hash")
