"""Broken temperature records in deliveries that arrive one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.cleaning import measured


def station_extremes(rows: DataFrame) -> DataFrame:
    """(sid, high, low): the greatest txk and least tnk of every station; null if it has none."""
    return rows.groupBy("sid").agg(F.max(measured("txk")).alias("high"), F.min(measured("tnk")).alias("low"))


def merge_extremes(standing: DataFrame, more: DataFrame) -> DataFrame:
    """The extremes of two sets of (sid, high, low) together."""
    both = standing.select("sid", "high", "low").unionByName(more.select("sid", "high", "low"))
    return both.groupBy("sid").agg(F.max("high").alias("high"), F.min("low").alias("low"))


def archive_extremes(rows: DataFrame) -> DataFrame:
    """Per archive (``path``, ``modificationTime``) and sid: high and low as in
    ``station_extremes``, with the earliest day of each."""
    early = (-F.unix_date("date")).alias("early")
    top = lambda value: F.max(F.when(value.isNotNull(), F.struct(value.alias("value"), early, "date")))
    per = rows.groupBy("path", "modificationTime", "sid").agg(top(measured("txk")).alias("top"), top(-measured("tnk")).alias("bottom"))
    return per.select("path", "modificationTime", "sid", F.col("top.value").alias("high"), F.col("top.date").alias("high_date"),
                      (-F.col("bottom.value")).alias("low"), F.col("bottom.date").alias("low_date"))


def broken_records(found: DataFrame, standing: DataFrame) -> DataFrame:
    """(path, sid, kind, date, value, previous) for the archives of ``found`` (from
    ``archive_extremes``) that beat ``standing`` (sid, high, low) and all archives of
    ``found`` before them, by modification time and path. Equalling a record breaks none, nor does a first value.
    """
    before = Window.partitionBy("sid").orderBy("modificationTime", "path").rowsBetween(Window.unboundedPreceding, -1)
    past = standing.select("sid", F.col("high").alias("old_high"), F.col("low").alias("old_low"))
    rows = found.join(past, "sid", "left").select("path", "sid", "high", "high_date", "low", "low_date",
        F.greatest("old_high", F.max("high").over(before)).alias("old_high"), F.least("old_low", F.min("low").over(before)).alias("old_low"))
    event = lambda kind: F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_date").alias("date"), F.col(kind).alias("value"), F.col(f"old_{kind}").alias("previous"))
    rows = rows.select("path", "sid", F.explode(F.array(event("high"), event("low"))).alias("e")).select("path", "sid", "e.*")
    return rows.where(F.when(F.col("kind") == "high", F.col("value") > F.col("previous")).otherwise(F.col("value") < F.col("previous")))
