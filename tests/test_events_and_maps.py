"""Storms and frost forecasts against plain Python on the tables."""

import datetime as dt
import math
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from stationlake.operators import storms
from stationlake.operators.mapping import points_around
from stationlake.plans import catalog
from tests.conftest import data_root


def km(a, b):
    (p, l), (q, m) = [[math.radians(x) for x in c] for c in (a, b)]
    return 2 * 6371.0 * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2))


def real(v):
    return v is not None and not math.isnan(v) and v != -999


def expected_storms(folder):
    place = {}
    for r in pq.read_table(f"{folder}/station_catalog.parquet").to_pylist():
        order = (-r["bis"].toordinal(), -r["von"].toordinal(), r["lat"], r["lon"])
        place[r["sid"]] = min(place.get(r["sid"], (order,)), (order,))
    found = {}
    for r in pq.read_table(f"{folder}/obs_history.parquet", columns=["sid", "date", "fx"]).to_pylist():
        if real(r["fx"]) and r["fx"] >= 20.8 and r["sid"] in place:
            found[r["date"], r["sid"]] = max(r["fx"], found.get((r["date"], r["sid"]), 0))
    near = defaultdict(list)
    sids = {s for _, s in found}
    for s in sids:
        near[s] = [t for t in sids if s == t or km(place[s][0][2:], place[t][0][2:]) <= 100]
    left, out = set(found), []
    while left:
        storm, todo = [], [left.pop()]
        while todo:
            day, sid = todo.pop()
            storm.append((day, sid))
            for step in (-1, 0, 1):
                touched = {(day + dt.timedelta(step), t) for t in near[sid]} & left
                left -= touched
                todo += touched
        peak = min(storm, key=lambda g: (-found[g], g))
        out.append((*peak, found[peak], min(storm)[0], max(storm)[0], len({s for _, s in storm}), len(storm)))
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_storms_match_a_plain_search(spark, folder):
    base = f"{data_root()}/{folder}"
    want = expected_storms(base)
    assert want and sorted(tuple(r) for r in catalog.storm_events(spark, base).collect()) == want


def test_a_dense_storm_gives_fewer_links_than_gales(spark):
    """Made-up gales at ten stations side by side on every day of a long storm, which crosses
    the spans in which links are searched, and a lone gale far away."""
    places = [(s, 50.0 + s / 100, 8.0) for s in range(10)] + [(99, 60.0, 8.0)]
    day = [dt.date(1969, 12, 1) + dt.timedelta(d) for d in range(80)]
    gusts = [(s, d, 21.0 + s) for s in range(10) for d in day] + [(99, day[5], 40.0)]
    positions = spark.createDataFrame(places, "sid int, lat double, lon double")
    found = storms.gales(spark.createDataFrame(gusts, "sid int, date date, fx double"), positions)
    got = {tuple(r) for r in storms.storms(found, positions).collect()}
    assert got == {(day[0], 9, 30.0, day[0], day[-1], 10, 800), (day[5], 99, 40.0, day[5], day[5], 1, 1)}
    span = pd.DataFrame([(i, s, (d - day[0]).days, 50.0 + s / 100, 8.0) for i, (s, d, _) in enumerate(gusts[:-1])], columns=["gale", "sid", "day", "lat", "lon"])
    assert len(storms._touching(100.0)(span)) == len(span) - 1


def test_grid_points_near_a_pole_and_the_date_line(spark):
    """Made-up stations: every grid point in reach is found, each once."""
    places = [(1, 89.6, 10.0), (2, 0.1, 179.9), (3, -89.05, 0.0), (4, 50.0, 8.0), (5, 90.0, 0.0)]
    got = points_around(spark.createDataFrame(places, "sid int, lat double, lon double")).collect()
    want = {(s, a / 2, o / 2) for s, lat, lon in places for a in range(-180, 181) if abs(a / 2 - lat) < 1 for o in range(-360, 360) if km((lat, lon), (a / 2, o / 2)) <= 100}
    assert len(got) == len(want) and {(r.sid, r.lat, r.lon) for r in got} == want
