"""SimHash near-duplicates by vantage-point trees over bit blocks.

Fingerprints that differ in at most ``r`` bits differ in at most ``r // b`` bits in one of
``b`` disjoint blocks of bits. Each block has its own vantage-point tree: a node holds a
vantage fingerprint and a radius, and splits by Hamming distance within the block. The
upper levels of the trees are the shards. A fingerprint lives in one shard a tree and is
asked in every shard whose boundary lies within ``r // b`` of it; by the triangle
inequality no other shard can hold a partner. Inside a shard the tree goes on to small
leaves, where full Hamming distances decide. Distances over whole fingerprints would
prune little: random ones lie nearly all at the same distance.

Linked fingerprints leave a shard as stars around the smallest document, one edge each,
so thousands of near copies never become all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.components import local_stars
from stationlake.llm.storage import stored
from stationlake.llm.tokens import release_memory
from stationlake.operators.graph import components

LEAF = 128


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, A-Z in lower case; without words 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(line, 42)]
    else:
        end = (np.cumsum([len(w) for w in words]) + np.arange(len(words))).tolist()
        start = [0, *(e + 1 for e in end[:-1])]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], 42) for a, b in zip(start, end[shingle - 1 :], strict=False)]
    set_bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * set_bits.sum(0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``id`` (long) and ``fingerprint`` (long, the 64 bits) of every document. Words are
    runs without ASCII white space. A text of fewer words than a shingle is one shingle;
    a null, empty or blank text has fingerprint 0. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint((t.as_py() or "").encode(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))],
                                  names=["id", "fingerprint"])
            del batch, bits
            release_memory()

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long").withColumnRenamed("id", id)


def _split(points: np.ndarray, mask: np.uint64, rng: np.random.Generator) -> tuple[np.uint64, int]:
    """A vantage point among ``points`` and the radius that halves them best."""
    best = None
    for vantage in rng.choice(points, min(3, len(points)), replace=False):
        near = np.cumsum(np.bincount(np.bitwise_count((points ^ vantage) & mask), minlength=65))
        radius = int(np.argmin(np.abs(2 * near - len(points))))
        uneven = abs(2 * int(near[radius]) - len(points))
        if best is None or uneven < best[0]:
            best = uneven, vantage, radius
    return best[1], best[2]


def _shards(sample: np.ndarray, masks: list[np.uint64], levels: int) -> list[dict[int, tuple[np.uint64, int]]]:
    """For each block, the upper nodes of its tree: number (root 1, children 2n and
    2n + 1) to vantage point and radius. A node without sampled points has no children."""
    rng, trees = np.random.default_rng(11), []
    for mask in masks:
        nodes, open_ = {}, {1: sample}
        for _ in range(levels):
            below = {}
            for n, points in open_.items():
                if len(points) > 1:
                    nodes[n] = vantage, radius = _split(points, mask, rng)
                    near = np.bitwise_count((points ^ vantage) & mask) <= radius
                    below |= {2 * n: points[near], 2 * n + 1: points[~near]}
            open_ = below
        trees.append(nodes)
    return trees


def _route(trees, masks, reach: int):
    """Rows (shard, fingerprint, first, home) for the shard each fingerprint lives in and
    every one within reach of it."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = frame["fingerprint"].to_numpy().view(np.uint64)
            for tree, (nodes, mask) in enumerate(zip(trees, masks, strict=True)):
                open_ = [(1, np.arange(len(bits)), np.ones(len(bits), bool))]
                while open_:
                    n, at, home = open_.pop()
                    if n in nodes:
                        vantage, radius = nodes[n]
                        d = np.bitwise_count((bits[at] ^ vantage) & mask).astype(np.int64)
                        near, far = d <= radius + reach, d > radius - reach
                        open_ += [(2 * n, at[near], home[near] & (d[near] <= radius)),
                                  (2 * n + 1, at[far], home[far] & (d[far] > radius))]
                    elif len(at):
                        yield pd.DataFrame({"shard": n * len(trees) + tree, "fingerprint": frame["fingerprint"].to_numpy()[at],
                                            "first": frame["first"].to_numpy()[at], "home": home})

    return run


def _links(homes: np.ndarray, asked: np.ndarray, mask: np.uint64, reach: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row of ``asked``, row of ``homes``) within ``bits`` bits, leaf by leaf."""
    rng, open_ = np.random.default_rng(5), [(np.arange(len(homes)), np.arange(len(asked)))]
    while open_:
        h, q = open_.pop()
        if not len(h) or not len(q):
            continue
        if len(h) > LEAF:
            vantage, radius = _split(homes[h], mask, rng)
            dh = np.bitwise_count((homes[h] ^ vantage) & mask)
            if (dh <= radius).any() and (dh > radius).any():
                dq = np.bitwise_count((asked[q] ^ vantage) & mask).astype(np.int64)
                open_ += [(h[dh <= radius], q[dq <= radius + reach]), (h[dh > radius], q[dq > radius - reach])]
                continue
        rows = max(1, (1 << 20) // len(h))
        for at in range(0, len(q), rows):
            part = q[at : at + rows]
            i, j = np.nonzero(np.bitwise_count(asked[part][:, None] ^ homes[h][None, :]) <= bits)
            yield part[i], h[j]


def _link_shards(masks, reach: int, bits: int):
    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        prints, first = frame["fingerprint"].to_numpy().view(np.uint64), frame["first"].to_numpy()
        home = frame["home"].to_numpy()
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for i, j in _links(prints[home], prints, masks[key[0] % len(masks)], reach, bits):
            u, v = first[i], first[home][j]
            apart = u != v
            if apart.any():
                u, v = local_stars(u[apart], v[apart])
                a, b = np.concatenate([a, u]), np.concatenate([b, v])
            if len(a) > 4 * len(frame):
                a, b = local_stars(a, b)
        a, b = local_stars(a, b)
        release_memory()
        return pd.DataFrame({"a": a, "b": b})

    return run


def near_duplicates(prints: DataFrame, id: str = "doc_id", max_bits: int = 4, blocks: int = 3,
                    per_shard: int = 4096, sample: int = 100_000) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id``: the smallest id reachable over links
    between fingerprints that differ in at most ``max_bits`` bits, the document included.

    A document without an id has no component and links with nothing; rows that share an id
    stay as many rows. ``prints`` has fingerprints as ``fingerprints`` returns them; it is read
    several times, so pass a stored table. The shards' boundaries come from at most
    ``sample`` fingerprints, which bounds the number of shards too; every fingerprint is
    searched exactly. Documents of equal fingerprint are one point of the search.
    """
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]
    reach = max_bits // blocks
    prints = prints.select(F.col(id).cast("long").alias("id"), "fingerprint")
    points = stored(prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprints")
    picked = points.orderBy(F.xxhash64("fingerprint")).select("fingerprint").limit(sample).toPandas()
    levels = max(0, int(np.ceil(np.log2(max(1, points.count() / per_shard)))))
    levels = min(levels, int(np.log2(max(1, len(picked) / 8))))
    trees = _shards(picked["fingerprint"].to_numpy(np.int64).view(np.uint64), masks, levels)
    routed = points.mapInPandas(_route(trees, masks, reach), "shard long, fingerprint long, first long, home boolean")
    found = routed.groupBy("shard").applyInPandas(_link_shards(masks, reach, max_bits), "a long, b long")
    classes = components(found)
    points = points.join(classes, F.col("first") == F.col("node"), "left").select(
        F.col("fingerprint").alias("point"), F.coalesce("component", "first").alias("component_id"))
    return prints.join(points, F.col("fingerprint") == F.col("point"), "left").select(
        F.col("id").alias(id), "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
