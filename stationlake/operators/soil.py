"""Soil water from day to day."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cleaning import measured

CAPACITY_MM = 100.0
DRY_MM = 50.0


def water_balance(obs: DataFrame) -> DataFrame:
    """(sid, date, loss): evaporation minus precipitation, mm, of every station-day that has
    temperature, humidity and precipitation. Evaporation follows Ivanov's formula; negative
    precipitation is a fault and left out."""
    rain = measured("rsk")
    days = obs.groupBy("sid", "date").agg(F.avg(measured("tmk")).alias("tmk"), F.avg(measured("upm")).alias("upm"), F.avg(F.when(rain >= 0, rain)).alias("rsk"))
    evaporation = F.lit(0.000036) * F.pow(F.col("tmk") + 25, F.lit(2.0)) * (F.lit(100.0) - F.col("upm"))
    return days.select("sid", "date", (evaporation - F.col("rsk")).alias("loss")).where(F.col("loss").isNotNull())


def yearly_deficit(days: DataFrame) -> DataFrame:
    """How far each station's soil dried out in a year: (sid, year, days, max_deficit, max_date,
    dry_days, end_deficit), from ``water_balance``.

    The deficit adds up the daily losses, but a full soil takes no more water and an empty one
    gives none, so each day needs the one before. A station is one group: at most one row per
    calendar day, whatever the number of stored rows.
    """
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame, deficit, course = frame.sort_values("date"), 0.0, []
        for loss in frame["loss"].tolist():
            deficit = min(max(deficit + loss, 0.0), CAPACITY_MM)
            course.append(deficit)
        return frame.assign(deficit=course)[["sid", "date", "deficit"]]

    course = days.groupBy("sid").applyInPandas(run, "sid int, date date, deficit double")
    years = course.groupBy("sid", F.year("date").alias("year")).agg(
        F.count("*").alias("days"), F.max("deficit").alias("max_deficit"), F.count_if(F.col("deficit") >= DRY_MM).alias("dry_days"),
        F.max_by("deficit", "date").alias("end_deficit"), F.sort_array(F.collect_list(F.struct("date", "deficit"))).alias("course"))
    # the first day that comes as near to the maximum as the arithmetic can tell
    first = F.filter("course", lambda d: d["deficit"] >= F.col("max_deficit") - 1e-6)[0]["date"]
    return years.select("sid", "year", "days", "max_deficit", first.alias("max_date"), "dry_days", "end_deficit")
