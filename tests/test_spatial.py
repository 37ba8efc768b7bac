"""Grid-indexed neighbour search against brute force on made-up positions."""

import math
import random

from stationlake.operators.spatial import nearest_neighbours, neighbours_within, starting_chord


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp = p2 - p1
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def points():
    rnd = random.Random(5)
    pts = {}
    sid = 1
    for _ in range(150):  # a dense cluster
        pts[sid] = (50 + rnd.uniform(-2, 2), 10 + rnd.uniform(-3, 3)); sid += 1
    for _ in range(25):  # scattered over the globe, poles and date line included
        pts[sid] = (rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 180)); sid += 1
    pts[sid] = pts[1]; sid += 1  # same position as another station
    pts[sid] = (89.99, 179.9); sid += 1
    pts[sid] = (-89.99, -179.9)
    return pts


def test_nearest_matches_brute_force(spark):
    pts = points()
    df = spark.createDataFrame([(s, la, lo) for s, (la, lo) in pts.items()], "sid int, lat double, lon double")
    got = {(r.sid, r.rank): (r.neighbour_sid, r.distance_km) for r in nearest_neighbours(df, 3).collect()}
    for s, p in pts.items():
        ranked = sorted((hav(p, q), o) for o, q in pts.items() if o != s)[:3]
        for rank, (d, o) in enumerate(ranked, start=1):
            assert got[(s, rank)][0] == o, (s, rank)
            assert math.isclose(got[(s, rank)][1], d, rel_tol=1e-9, abs_tol=1e-9)
    assert len(got) == 3 * len(pts)


def test_one_distant_station_does_not_widen_the_cells(spark):
    rnd = random.Random(3)
    near = [(i, 50 + rnd.uniform(-2, 2), 10 + rnd.uniform(-3, 3)) for i in range(1000)]
    schema = "sid int, lat double, lon double"
    alone = starting_chord(spark.createDataFrame(near, schema), 16.0)
    assert starting_chord(spark.createDataFrame([*near, (1000, -40.0, -170.0)], schema), 16.0) == alone < 0.05


def test_within_radius_matches_brute_force(spark):
    pts = points()
    df = spark.createDataFrame([(s, la, lo) for s, (la, lo) in pts.items()], "sid int, lat double, lon double")
    got = {(r.sid, r.neighbour_sid) for r in neighbours_within(df, 50.0).collect()}
    want = {(s, o) for s, p in pts.items() for o, q in pts.items() if o != s and hav(p, q) <= 50.0}
    assert got == want
