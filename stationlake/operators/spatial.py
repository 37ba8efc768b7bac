"""Neighbour search on the sphere with a 3-D grid index instead of all pairs.

Stations become unit vectors. A cubic grid of side ``g`` (in chord units) buckets
them; a station meets candidates only from its own and the 26 surrounding cells, by
an equi-join on cell coordinates. For a point in the centre cell every point outside
that 3x3x3 block is at least the distance from the point to the block's faces away,
so:

* a radius search with ``g`` >= the radius' chord is exact in one join;
* a k-nearest search is exact for every station whose k-th candidate is nearer than
  its block faces. The rest go to the next level with ``g`` doubled, until the
  block covers the sphere (``g`` >= 2, the sphere's diameter). Dense areas resolve
  at small cells, sparse ones later, so the candidate count follows local density
  and no group meets all others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.geo import haversine_km, unit_vector
from stationlake.schemas import EARTH_RADIUS_KM
from stationlake.session import cut_lineage

_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def chord_of_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Chord length on the unit sphere of a great-circle distance in km."""
    return 2.0 * math.sin(min(km / radius_km, math.pi) / 2.0)


def _with_cells(points: DataFrame, g: float) -> DataFrame:
    x, y, z = unit_vector("lat", "lon")
    p = points.select("sid", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))
    return p.select(
        "*",
        F.floor(F.col("x") / g).cast("long").alias("cx"),
        F.floor(F.col("y") / g).cast("long").alias("cy"),
        F.floor(F.col("z") / g).cast("long").alias("cz"),
    )


def _candidates(centres: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs (centre, other) with the other in one of the centre's 27 cells."""
    offsets = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i, j, k in _OFFSETS])
    probes = centres.select("*", F.explode(offsets).alias("o")).select(
        F.col("sid"), F.col("lat"), F.col("lon"),
        (F.col("cx") + F.col("o")[0]).alias("kx"),
        (F.col("cy") + F.col("o")[1]).alias("ky"),
        (F.col("cz") + F.col("o")[2]).alias("kz"),
        F.col("bound"),
    )
    o = others.select(
        F.col("sid").alias("neighbour_sid"), F.col("lat").alias("nlat"), F.col("lon").alias("nlon"),
        F.col("cx").alias("kx"), F.col("cy").alias("ky"), F.col("cz").alias("kz"),
    )
    pairs = probes.join(o, ["kx", "ky", "kz"]).where(F.col("sid") != F.col("neighbour_sid"))
    return pairs.select(
        "sid", "neighbour_sid", "bound",
        haversine_km("lat", "lon", "nlat", "nlon").alias("distance_km"),
    )


def _face_bound(g: float):
    """Chord distance from a point to the faces of its 3x3x3 block of cells."""
    parts = []
    for a, c in (("x", "cx"), ("y", "cy"), ("z", "cz")):
        parts.append(F.col(a) - (F.col(c) - 1) * g)
        parts.append((F.col(c) + 2) * g - F.col(a))
    return F.least(*parts)


def neighbours_within(points: DataFrame, radius_km: float) -> DataFrame:
    """All pairs (sid, neighbour_sid, distance_km) of distinct sids within the radius."""
    g = max(chord_of_km(radius_km), 1e-9)
    cells = _with_cells(points, g)
    pairs = _candidates(cells.withColumn("bound", F.lit(None).cast("double")), cells)
    return pairs.where(F.col("distance_km") <= F.lit(radius_km)).select(
        "sid", "neighbour_sid", "distance_km"
    )


def starting_chord(points: DataFrame, crowd: float) -> float:
    """The largest cell side, of 2 halved up to 20 times, at which a station shares its
    cell with fewer than ``crowd`` stations on average.

    It follows where the stations are, so one far from all others does not widen the
    cells of the rest. One aggregate of 21 rows reaches the Spark driver.
    """
    x, y, z = unit_vector("lat", "lon")
    sides = F.explode(F.array(*[F.lit(2.0 / 2 ** i) for i in range(21)]))
    p = points.select(x.alias("x"), y.alias("y"), z.alias("z"), sides.alias("side"))
    cells = p.groupBy("side", *[F.floor(F.col(a) / F.col("side")).alias(f"c{a}") for a in "xyz"]).count()
    seen = F.sum(F.col("count") * F.col("count")) / F.sum("count")
    fits = cells.groupBy("side").agg(seen.alias("seen")).where(F.col("seen") < crowd)
    return fits.agg(F.max("side")).first()[0] or 2.0 / 2 ** 20


def nearest_neighbours(points: DataFrame, k: int = 3, start_km: float | None = None) -> DataFrame:
    """Per sid, the ``k`` nearest other sids: (sid, rank, neighbour_sid, distance_km).

    Ranked by haversine distance, ties by smaller neighbour sid. Exact: see the module
    notes. Each level runs one equi-join for the stations still open; the number of
    levels is at most 1 + log2(2 / start chord). Without ``start_km`` the first cell holds
    up to about 4 (k + 1) stations where stations are dense, so most resolve in the first level.
    """
    results = []
    pending = points.select("sid", "lat", "lon")
    g = starting_chord(pending, 4.0 * (k + 1)) if start_km is None else chord_of_km(start_km)
    while True:
        # unit vectors lie in [-1, 1]^3, so with cells of side 2 the block of 27 cells
        # around any point covers the whole sphere
        final = g >= 2.0
        cells = _with_cells(points, g)
        centres = _with_cells(pending, g).withColumn("bound", _face_bound(g))
        cand = _candidates(centres, cells)
        w = Window.partitionBy("sid").orderBy(F.col("distance_km"), F.col("neighbour_sid"))
        ranked = cut_lineage(
            cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        )
        # the k-th candidate must lie strictly inside the block's faces (small margin)
        kth = ranked.groupBy("sid").agg(
            F.max("rank").alias("found"),
            F.max("distance_km").alias("kth_km"),
            F.first("bound").alias("bound"),
        )
        kth_chord = F.lit(2.0) * F.sin(F.col("kth_km") / F.lit(2.0 * EARTH_RADIUS_KM))
        ok = (F.col("found") >= k) & (kth_chord < F.col("bound") - F.lit(1e-12))
        done = kth.select("sid") if final else kth.where(ok).select("sid")
        results.append(ranked.join(done, "sid", "left_semi").select(
            "sid", F.col("rank").cast("int").alias("rank"), "neighbour_sid", "distance_km"
        ))
        if final:
            break
        pending = cut_lineage(pending.join(done, "sid", "left_anti"))
        if pending.isEmpty():
            break
        g *= 2.0
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
