"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The count is one partial aggregation: no rows move. Above the bound the join is left to a shuffle. Meant for dimension-sized
    inputs whose plan is cheap to run twice (a catalogue scan, a checkpoint).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
