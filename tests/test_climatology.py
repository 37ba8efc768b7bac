"""Singular values against numpy; climate types on separable made-up profiles."""

import datetime as dt

import numpy as np

from stationlake.operators.climate import monthly_normals

COLS = [f"m{m}" for m in range(1, 13)]


def test_normals_of_rain_only_stations_and_short_months(spark):
    days = [(1, dt.date(2000, 6, 1), None, 3.0), (1, dt.date(2001, 6, 2), None, 1.0), (2, dt.date(2000, 6, 1), 7.0, None),
            (3, dt.date(1990, 6, 1), 7.0, 1.0)]
    df = spark.createDataFrame(days, "sid int, date date, tmk double, rsk double")
    got = sorted(tuple(r) for r in monthly_normals(df).collect())
    assert got == [(1, 6, None, 0, 60.0, 2), (2, 6, 7.0, 1, None, 1)]
