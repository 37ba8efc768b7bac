"""Cleaning of stored observations and their collapse to station-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cleaning import null_marker
from stationlake.schemas import MEASURE_COLUMNS, MISSING_MARKER


def null_markers(obs: DataFrame, columns=MEASURE_COLUMNS, marker: int = MISSING_MARKER) -> DataFrame:
    """Stored missing markers (-999 in value) become NULL in the given columns."""
    cols = set(columns)
    return obs.select(*[null_marker(c, marker).alias(c) if c in cols else F.col(c) for c in obs.columns])


def dedupe(obs: DataFrame) -> DataFrame:
    """One copy of each distinct row over all columns; NULLs compare equal.

    The row itself is the grouping key, so a station with many repeated days spreads
    over all reducers, and map-side partial aggregation removes local repeats before
    the shuffle.
    """
    return obs.distinct()


def station_days(obs: DataFrame, measures=MEASURE_COLUMNS, marker: int = MISSING_MARKER,
                 keys=("sid", "date")) -> DataFrame:
    """One row per (sid, date): each measure is the mean of its non-missing values.

    Rows sharing a station-day are repeats or corrections; their mean is the day's
    value (NULL if none). ``rows`` counts the stored rows of the day. After this step a
    station holds at most one row per calendar day, which bounds every per-station
    window or group that follows, whatever the raw skew.
    """
    aggs = [F.avg(null_marker(c, marker).cast("double")).alias(c) for c in measures]
    return obs.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("rows"))

