"""Storms: gales at nearby stations and on following days, joined into events."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cleaning import measured
from stationlake.operators.graph import components
from stationlake.operators.joins import bounded_broadcast
from stationlake.schemas import EARTH_RADIUS_KM
from stationlake.session import cut_lineage

# Days whose gales are linked in one group.
SPAN_DAYS = 32


def gales(obs: DataFrame, positions: DataFrame, min_speed: float = 20.8, max_stations: int = 100_000) -> DataFrame:
    """(gale, sid, date, fx): the days of the stations in ``positions`` whose strongest gust
    reaches ``min_speed`` m/s. ``gale`` numbers them by day and station."""
    strong = obs.select("sid", "date", measured("fx").alias("fx")).where(F.col("fx") >= min_speed)
    strong = strong.join(bounded_broadcast(positions.select("sid"), max_stations), "sid").groupBy("sid", "date").agg(F.max("fx").alias("fx"))
    number = F.shiftleft(F.unix_date("date").cast("long"), 32) + F.col("sid")
    return strong.select(number.alias("gale"), "sid", "date", "fx")


def _touching(radius_km: float):
    """Of gales (gale, sid, day, lat, lon) the links (gale, other) that hold each storm among
    them together: one from every gale but the first to the first."""

    def run(span: pd.DataFrame) -> pd.DataFrame:
        span = span.sort_values("day")
        gale, sid, day = (span[c].to_numpy() for c in ("gale", "sid", "day"))
        lat, lon = (np.radians(span[c].to_numpy(float)) for c in ("lat", "lon"))
        low, high = np.searchsorted(day, day - 1), np.searchsorted(day, day + 1, "right")
        left, head = np.ones(len(span), bool), np.arange(len(span))
        for first in range(len(span)):
            todo = [first] if left[first] else []
            left[first] = False
            while todo:
                i = todo.pop()
                at = low[i] + np.flatnonzero(left[low[i] : high[i]])
                a = np.sin((lat[at] - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat[at]) * np.sin((lon[at] - lon[i]) / 2) ** 2
                near = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(a))) <= radius_km
                at = at[near | (sid[at] == sid[i])]
                left[at], head[at] = False, first
                todo += at.tolist()
        linked = head != np.arange(len(span))
        return pd.DataFrame({"gale": gale[linked], "other": gale[head[linked]]})

    return run


def storms(found: DataFrame, positions: DataFrame, radius_km: float = 100.0, max_stations: int = 100_000) -> DataFrame:
    """One row per storm of ``found`` (from ``gales``): peak_date, peak_sid, max_fx,
    start_date, end_date, stations, station_days.

    Two gales belong together if they are at most a day apart, at one station or at two
    within the radius. They are searched in spans of days that share their border day; a span
    gives fewer links than it has gales, however many of them touch. Of equal peaks the
    earliest counts, then the one with the smallest sid.
    """
    found = cut_lineage(found)
    placed = found.join(bounded_broadcast(positions.select("sid", "lat", "lon"), max_stations), "sid")
    day = F.unix_date("date")
    spans = F.explode(F.array_distinct(F.array(F.floor(day / SPAN_DAYS), F.floor((day - 1) / SPAN_DAYS))))
    placed = placed.select("gale", "sid", day.alias("day"), "lat", "lon", spans.alias("span"))
    links = placed.groupBy("span").applyInPandas(_touching(radius_km), "gale long, other long")
    member = components(links, "gale", "other")
    events = found.join(member, F.col("gale") == F.col("node"), "left").withColumn("storm", F.coalesce("component", "gale"))
    peak = F.max(F.struct("fx", (-F.unix_date("date")).alias("early"), (-F.col("sid")).alias("low"), "date", "sid")).alias("peak")
    # stations are counted from one row per storm and station, so a long storm is no single group of days
    parts = events.groupBy("storm", "sid").agg(peak, F.min("date").alias("start"), F.max("date").alias("end"), F.count("*").alias("days"))
    whole = parts.groupBy("storm").agg(F.max("peak").alias("peak"), F.min("start").alias("start_date"), F.max("end").alias("end_date"),
                                       F.count("*").alias("stations"), F.sum("days").alias("station_days"))
    return whole.select(F.col("peak.date").alias("peak_date"), F.col("peak.sid").alias("peak_sid"), F.col("peak.fx").alias("max_fx"),
                        "start_date", "end_date", "stations", "station_days")
