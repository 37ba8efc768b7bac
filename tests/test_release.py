"""Catalogue release comparison, upsert, versioned dimension and day runs.

Station rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from stationlake.operators.release import release_diff, upsert_release, versioned_dimension
from stationlake.operators.runs import coverage, day_runs, longest_run

SCHEMA = "sid int, von date, bis date, height int, lat double, lon double, wsname string, state string"
D = dt.date


def st(sid, bis=D(2020, 1, 1), name="A", lat=50.0, state="S"):
    return (sid, D(1900, 1, 1), bis, 10, lat, 8.0, name, state)


def test_release_diff(spark):
    old = spark.createDataFrame([st(1), st(2), st(3), st(4), st(4)], SCHEMA)
    new = spark.createDataFrame([st(1), st(2, name="B", lat=51.0), st(5), st(4)], SCHEMA)
    got = {r.sid: (r.change, r.fields) for r in release_diff(old, new).collect()}
    assert got == {1: ("same", []), 2: ("changed", ["lat", "wsname"]), 3: ("withdrawn", []),
                   4: ("same", []), 5: ("added", [])}


def test_upsert_release(spark):
    stored = spark.createDataFrame([st(1), st(1, bis=D(2010, 1, 1)), st(2)], SCHEMA)
    rel = spark.createDataFrame([(1, *st(2, name="first")), (2, *st(2, name="last")), (3, *st(3))],
                                "line_no int, " + SCHEMA)
    got = sorted((r.sid, r.wsname, r.bis) for r in upsert_release(stored, rel).collect())
    assert got == [(1, "A", D(2010, 1, 1)), (1, "A", D(2020, 1, 1)), (2, "last", D(2020, 1, 1)), (3, "A", D(2020, 1, 1))]


def test_versioned_dimension(spark):
    a = spark.createDataFrame([st(1), st(2), st(3)], SCHEMA)
    b = spark.createDataFrame([st(1), st(2, name="B"), st(4)], SCHEMA)
    c = spark.createDataFrame([st(1), st(2, name="B"), st(3)], SCHEMA)
    d1, d2, d3 = D(2024, 1, 1), D(2025, 1, 1), D(2026, 1, 1)
    got = sorted((r.sid, r.valid_from, r.valid_to, r.wsname, r.is_current)
                 for r in versioned_dimension([(d1, a), (d2, b), (d3, c)]).collect())
    assert got == [
        (1, d1, None, "A", True),
        (2, d1, d2, "A", False), (2, d2, None, "B", True),
        (3, d1, d2, "A", False), (3, d3, None, "A", True),
        (4, d2, d3, "A", False),
    ]


def test_day_runs_and_coverage(spark):
    days = [1, 2, 3, 5, 6, 7, 8, 20]
    rows = [(1, D(2000, 1, d), 0.0 if d != 6 else 5.0) for d in days] + [(1, D(2000, 1, 2), 0.0)]
    df = spark.createDataFrame(rows, "sid int, date date, rsk double")
    runs = sorted((r.start_date.day, r.length) for r in day_runs(df.distinct(), F.col("rsk") < 1.0).collect())
    assert runs == [(1, 3), (5, 1), (7, 2), (20, 1)]
    best = longest_run(day_runs(df.distinct(), F.col("rsk") < 1.0)).first()
    assert (best.length, best.start_date) == (3, D(2000, 1, 1))
    cov = coverage(df.select("sid", "date")).first()
    assert (cov.days, cov.span_days, cov.missing_days, cov.repeat_rows, cov.longest_gap) == (8, 20, 12, 1, 11)


def test_positions_follow_the_order_across_partitions(spark):
    from stationlake.operators.ordering import with_positions

    df = spark.range(0, 5000, numPartitions=7).selectExpr("id", "(id * 7919) % 5000 AS k")
    got = with_positions(df, [F.col("k").asc(), F.col("id").asc()]).collect()
    assert sorted(r.pos for r in got) == list(range(1, 5001))
    assert all(r.pos == r.k + 1 for r in got)


def test_positions_are_consecutive_with_other_columns_in_many_ranges(spark):
    from stationlake.operators.ordering import with_positions

    df = spark.range(0, 600_000, numPartitions=6).selectExpr("id", "hash(id) AS k", "repeat(md5(string(id)), 4) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_positions(df, [F.col("k").asc(), F.col("id").asc()])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first()[:] == (1, 600_000, 600_000)
