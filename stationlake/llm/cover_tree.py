"""Near-duplicate vectors: exact threshold pairs by dual traversal of cover trees.

Unit vectors have cosine at least ``c`` when they lie within ``sqrt(2 - 2 c)`` of each
other. The upper levels of a cover tree, built from a bounded sample per label, are the
cells: every vector lives in the cell of its nearest centre and is compared in each cell
whose covering radius plus that distance reaches it. The members of a cell and the vectors
compared with them are both dealt by hash to parts of bounded size, and each pair of parts
is a task. In a task both sides get a cover tree (nested levels, radii halved) and
pairs of nodes are followed down: too far apart by their covering radii, they are dropped;
near enough for all their members, they are counted whole; leaves are compared in double
precision. Links leave a task as a count per vector and a star around the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.components import local_stars
from stationlake.llm.storage import stored
from stationlake.operators.graph import components

LEAF = 64
SLACK = 1e-6  # node bounds this near the threshold decide nothing


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(float) if len(vectors) else np.zeros((0, 1))
    x = x / np.abs(x).max(axis=1, keepdims=True)  # else squares may overflow or vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _far(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (x @ centre), 0))


class Node:
    """Members of a subtree, their centre and covering radius; no children: a leaf."""

    def __init__(self, x: np.ndarray, rows: np.ndarray, centre: int, scale: float):
        self.rows, self.centre = rows, x[centre]
        away = _far(x[rows], self.centre)
        self.radius, self.children = float(away.max(initial=0)), []
        while len(rows) > LEAF and scale > 1e-3:
            scale /= 2
            if scale >= self.radius:
                continue
            left, parts = rows[np.argsort(away, kind="stable")], []
            while len(left) and len(parts) <= len(rows) // 8:  # more: nothing is near anything
                near = _far(x[left], x[left[0]]) <= scale
                parts.append((left[near], left[0]))
                left = left[~near]
            if not len(left):
                self.children = [Node(x, part, c, scale) for part, c in parts]
            break


def _traverse(a: Node, b: Node, reach: float) -> Iterator[tuple[Node, Node, bool]]:
    """Pairs of nodes whose members all link (True) or have to be compared (False)."""
    open_ = [(a, b)]
    while open_:
        a, b = open_.pop()
        gap, around = float(_far(a.centre[None], b.centre)[0]), a.radius + b.radius
        if gap - around > reach + SLACK:
            continue
        if gap + around < reach - SLACK:
            yield a, b, True
        elif a.children and (not b.children or a.radius >= b.radius):
            open_ += [(child, b) for child in a.children]
        elif b.children:
            open_ += [(a, child) for child in b.children]
        else:
            yield a, b, False


def _link(cosine: float):
    reach = float(np.sqrt(2 - 2 * cosine))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        home, frame = frame[frame["home"]], frame[~frame["home"]]
        asked, x, y = frame["first"].to_numpy(), _unit(frame["vector"]), _unit(home["vector"])
        homes, copies = home["first"].to_numpy(), home["copies"].to_numpy()
        links, edges = np.zeros(len(asked), np.int64), []
        if len(homes) and len(asked):
            trees = Node(x, np.arange(len(x)), 0, 2.0), Node(y, np.arange(len(y)), 0, 2.0)
            for a, b, whole in _traverse(*trees, reach):
                if whole:
                    links[a.rows] += copies[b.rows].sum()
                    members = np.concatenate([asked[a.rows], homes[b.rows]])
                    edges.append((members, np.full(len(members), members.min())))
                    continue
                for at in range(0, len(a.rows), 1024):
                    part = a.rows[at : at + 1024]
                    near = x[part] @ y[b.rows].T >= cosine
                    links[part] += near @ copies[b.rows]
                    i, j = np.nonzero(near)
                    edges.append(local_stars(asked[part[i]], homes[b.rows[j]]))
        u, v = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*edges, strict=True)) if edges else (np.zeros(0, np.int64),) * 2
        u, v = local_stars(u, v)
        found = links > 0
        return pd.DataFrame({"a": np.concatenate([asked[found], u]), "b": np.concatenate([asked[found], v]),
                             "links": np.concatenate([links[found], np.zeros(len(u), np.int64)])})

    return run


def _centres(x: np.ndarray, wanted: int) -> np.ndarray:
    """At least one and at most ``wanted`` centres: the levels of a cover tree from the
    top, each adding points farther than its radius from all centres so far."""
    chosen, away, radius = [0], _far(x, x[0]), 1.0
    while len(chosen) < wanted and away.max() > 1e-3:
        far = np.flatnonzero(away > radius)
        if len(far):
            chosen.append(int(far[0]))
            away = np.minimum(away, _far(x, x[far[0]]))
        else:
            radius /= 2
    return x[chosen]


def near_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = 0.93, per_cell: int = 4096, sample: int = 20_000) -> DataFrame:
    """``id``, ``n_links`` (other vectors of the same label with at least this cosine) and
    ``component_id`` (smallest id reachable over links, itself included).

    Vectors that are null, empty, zero or hold a null or non-finite value, and those with a
    null label, link with nothing; vectors of different lengths do not either. Exact copies
    are one point of the search and count as links of each other. ``id`` is unique and not
    null. Other columns are ignored. Cell centres come from at most ``sample`` vectors.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    usable = F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda v: v != 0)
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).cast("string").alias("label"))
    rows = rows.withColumn("label", F.when(F.coalesce(usable, F.lit(False)), F.concat_ws(":", F.size("vector"), "label")))
    points = stored(rows.where("label is not null").groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")

    sizes = {r["label"]: r["count"] for r in points.groupBy("label").count().collect()}
    picked = points.select("label", "vector").orderBy(F.xxhash64("first")).limit(sample).toPandas()
    centres = {k: _centres(_unit(g["vector"]), -(-sizes[k] // per_cell)) for k, g in picked.groupby("label")}

    def cells(frame: pd.DataFrame) -> Iterator[tuple[str, pd.DataFrame, np.ndarray, np.ndarray]]:
        """Per label its rows, their distances to the centres (one at the origin for a label
        the sample lacks, at distance 1 from all) and their own cells."""
        for k, group in frame.groupby("label"):
            x = _unit(group["vector"])
            away = np.sqrt(np.maximum(2 - 2 * (x @ centres[k].T), 0)) if k in centres else np.ones((len(x), 1))
            yield k, group, away, away.argmin(1)

    def cover(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k, _, away, own in cells(frame):
                yield pd.DataFrame({"label": k, "cell": own, "radius": away.min(1)}).groupby(["label", "cell"], as_index=False).agg(radius=("radius", "max"), n=("radius", "size"))

    covered = points.mapInPandas(cover, "label string, cell long, radius double, n long")
    found = covered.groupBy("label", "cell").agg(F.max("radius"), F.sum("n")).collect()
    bounds = {(k, c): (radius, -(-n // (2 * per_cell))) for k, c, radius, n in found}
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK

    def asking(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k, _, away, _ in cells(frame):
                radii = np.array([bounds.get((k, c), (-np.inf,))[0] for c in range(away.shape[1])])
                yield pd.DataFrame({"label": k, "cell": np.arange(len(radii)), "n": (away <= radii + reach).sum(0)})

    near = points.mapInPandas(asking, "label string, cell long, n long").groupBy("label", "cell").agg(F.sum("n")).collect()
    blocks = {(k, c): -(-n // (2 * per_cell)) for k, c, n in near}

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k, group, away, own in cells(frame):
                dealt = pd.util.hash_array(group["first"].to_numpy()).astype(np.int64) & (2**62 - 1)
                for c in range(away.shape[1]):
                    if (k, c) not in bounds:
                        continue
                    radius, parts = bounds[k, c]
                    sides = (True, own == c, parts, blocks[k, c]), (False, away[:, c] <= radius + reach, blocks[k, c], parts)
                    for home, chosen, mine, others in sides:
                        rows, step = np.flatnonzero(chosen), max(1, 10_000 // others)
                        for at in range(0, len(rows), step):
                            row = np.repeat(rows[at : at + step], others)
                            place, other = dealt[row] % mine, np.arange(len(row)) % others
                            yield group.iloc[row].assign(cell=c, part=place if home else other, block=other if home else place, home=home)

    visits = points.mapInPandas(visit, "label string, vector array<double>, first long, copies long, cell long, part long, block long, home boolean")
    linked = stored(visits.groupBy("label", "cell", "part", "block").applyInPandas(_link(cosine), "a long, b long, links long"), "links")
    classes = components(linked.where("links = 0"))
    counts = linked.groupBy("a").agg(F.sum("links").alias("links"))
    points = points.join(counts, F.col("first") == F.col("a"), "left").join(classes, F.col("first") == F.col("node"), "left")
    points = points.select(F.col("label").alias("of"), F.col("vector").alias("same"), "links", F.coalesce("component", "first").alias("component"))
    rows = rows.join(points, (F.col("label") == F.col("of")) & (F.col("vector") == F.col("same")), "left")
    return rows.select(F.col("id").alias(id), F.greatest(F.coalesce("links", F.lit(1)) - 1, F.lit(0)).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id"))
