"""The trie of conversation beginnings: which turns many conversations share.

Conversations become paths of turn keys and are sorted by them, so each node's members lie
together. Splitter paths cut that order into shards. A node that is a prefix of a splitter may
reach over several shards; these nodes form the skeleton, which is small (splitters times their
turns) and known to every task. Each shard finishes all its other nodes alone, in one pass over
its sorted paths with a stack of open nodes, and gives one partial row for each skeleton node
it touches. Partial rows are summed by Spark, and the skeleton is then finished from its leaves
up. Equal paths are ordered by conversation id, so many copies of one conversation spread over
shards, too.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storage import stored

KEY = 16  # bytes of a turn's key
WORD = r"[^\x20\x09-\x0D]+"
NOTHING = hashlib.sha256(b"").hexdigest()

# Rows a shard gives: finished nodes, nodes whose parent is in the skeleton, partial skeleton
# nodes, and runs of conversations that end at a skeleton node.
DONE, HANGING, PARTIAL, ENDS = range(4)
ROW = ("kind int, splitter int, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, "
       "n_leaves long, saved_tokens long, words long, ends string")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_turns(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, turns): each conversation's turns in order (null first, ties by content), as an
    array of ``key`` (of role and text; null counts as empty) and ``words``. Rows without a
    conversation id are left out."""
    said, who = F.coalesce(text, F.lit("")), F.coalesce(role, F.lit(""))
    key = F.md5(F.concat(F.length(who).cast("string"), F.lit(":"), who, said))
    turns = rows.where(F.col(id).isNotNull()).select(F.col(id).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), key.alias("key"), F.regexp_count(said, F.lit(WORD)).alias("words")).alias("t"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.transform("t", lambda t: F.struct(t["key"], t["words"])).alias("turns"))


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the start."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // KEY
    low, high = 0, most // KEY  # equal up to low, different within high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[: middle * KEY] == b[: middle * KEY] else (low, middle)
    return low


class Skeleton:
    """The nodes on the way to the splitters. A node is named by the first splitter that has
    it and its depth; the root is (0, 0)."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.first = []  # for each splitter and depth: the first splitter with that node
        for i, (path, _) in enumerate(splitters):
            shared = common_turns(splitters[i - 1][0], path) if i else 0
            self.first.append([0, *self.first[i - 1][1 : shared + 1], *[i] * (len(path) // KEY - shared)] if i else [0] * (len(path) // KEY + 1))

    def shard_of(self, path: bytes, conv: int) -> int:
        return bisect_right(self.splitters, (path, conv))

    def names(self, path: bytes, shard: int) -> list[int]:
        """For each depth at which the path runs in the skeleton: the node's splitter."""
        best = [0]
        for i in (shard - 1, shard):
            if 0 <= i < len(self.splitters):
                shared = common_turns(path, self.splitters[i][0])
                if shared >= len(best):
                    best = self.first[i][: shared + 1]
        return best


class _Node:
    __slots__ = ("children", "conv", "ends", "leaves", "n", "name", "saved", "waiting", "words")

    def __init__(self, name: int | None, words: int):
        self.name, self.words = name, words
        self.n = self.children = self.leaves = self.saved = 0
        self.conv, self.ends, self.waiting = None, None, []


def walk_shard(rows: Iterable[tuple[int, bytes, list[int], int]], skeleton: Skeleton, run: int = 1 << 16) -> Iterator[tuple]:
    """Rows (see ``ROW``) for conversations (shard, path, words of each turn, id) in order.

    A finished node waits for its parent's smallest member; what waits is bounded by the shard.
    """
    open_, before, last = [], b"", None

    def end_run(node: _Node, depth: int) -> tuple:
        ids, node.ends = node.ends, None
        return (ENDS, node.name, depth, ids[0], None, len(ids), None, None, None, None, ",".join(map(str, ids)))

    def close(down_to: int) -> Iterator[tuple]:
        while len(open_) > down_to:
            node, depth = open_.pop(), len(open_)
            up = open_[-1] if open_ else None
            if up is not None:
                up.n += node.n
                up.conv = node.conv if up.conv is None else min(up.conv, node.conv)
            if node.name is not None:
                if node.ends:
                    yield end_run(node, depth)
                yield (PARTIAL, node.name, depth, node.conv, None, node.n, node.children, node.leaves, node.saved, node.words, None)
                continue
            leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.words
            digest = node.ends.hexdigest() if node.ends else NOTHING
            for child in node.waiting:
                yield (DONE, None, child[0], child[1], node.conv, *child[2:6], None, child[6])
            done = (depth, node.conv, node.n, node.children, leaves, saved, digest)
            up.children += 1
            up.leaves += leaves
            up.saved += saved
            if up.name is None:
                up.waiting.append(done)
            else:
                yield (HANGING, up.name, depth, node.conv, None, *done[2:6], None, digest)

    for shard, path, words, conv in rows:
        if shard != last:
            yield from close(0)
            before, last = b"", shard
        if not open_ or path != before:
            names = skeleton.names(path, shard)
            yield from close(common_turns(before, path) + 1 if open_ else 0)
            for depth in range(len(open_), len(path) // KEY + 1):
                open_.append(_Node(names[depth] if depth < len(names) else None, words[depth - 1] if depth else 0))
            before = path
        node = open_[-1]
        node.n += 1
        node.conv = conv if node.conv is None else min(node.conv, conv)
        if node.name is None:
            if node.ends is None:
                node.ends = hashlib.sha256(str(conv).encode())
            else:
                node.ends.update(f",{conv}".encode())
        else:
            node.ends = node.ends or []
            node.ends.append(conv)
            if len(node.ends) >= run:
                yield end_run(node, len(open_) - 1)
    yield from close(0)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in ROW.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.record_batch([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the runs of each node, which come in order; one run is held at a time."""
    node, digest = None, None
    row = lambda: pa.record_batch([pa.array([node[0]], pa.int32()), pa.array([node[1]], pa.int32()), pa.array([digest.hexdigest()])], names=["splitter", "depth", "ends"])
    for batch in batches:
        for splitter, depth, ends in zip(*(batch.column(c).to_pylist() for c in ("splitter", "depth", "ends")), strict=True):
            if (splitter, depth) == node:
                digest.update(b",")
            else:
                if node is not None:
                    yield row()
                node, digest = (splitter, depth), hashlib.sha256()
            digest.update(ends.encode())
    if node is not None:
        yield row()


def _finish(skeleton: Skeleton, partial: list) -> list[tuple]:
    """The skeleton's nodes from their summed partial rows, deepest first."""
    nodes = {(r["splitter"], r["depth"]): r.asDict() for r in partial}
    out = []
    for (splitter, depth), node in sorted(nodes.items(), key=lambda x: -x[0][1]):
        leaves = node["n_leaves"] if node["n_children"] else 1
        saved = node["saved_tokens"] + (node["n_convs"] - 1) * node["words"]
        parent = None
        if depth:
            up = nodes[skeleton.first[splitter][depth - 1], depth - 1]
            up["n_children"] += 1
            up["n_leaves"] += leaves
            up["saved_tokens"] += saved
            parent = up["conv_id"]
        out.append((splitter, depth, node["conv_id"], parent, node["n_convs"], node["n_children"], leaves, saved))
    return out


def prefix_trie(conversations: DataFrame, shard_size: int = 50_000, sample: int = 16) -> DataFrame:
    """One row per node of the trie of ``conversations`` (conv_id, turns; see
    ``conversation_turns``). A node is a distinct sequence of first turns.

    Returns ``conv_id`` (the smallest member), ``depth`` (0: the root, without turns),
    ``parent_conv_id`` (the parent's smallest member; null for the root), ``n_convs`` (members:
    conversations that begin so), ``n_children``, ``n_leaves`` (nodes without children in its
    subtree), ``saved_tokens`` (words that storing each node once saves in its subtree) and
    ``ends_sha256`` (digest of the ids of members that end there, ascending and joined by commas).

    Conversations without turns are members of the root; no conversation at all gives no row.
    Repeated ids count once for each row. Each conversation's keys travel in one row, 16 bytes a
    turn. Shards hold about ``shard_size`` conversations; ``sample`` conversations for each
    shard, chosen by a hash of their id, are read on the Spark driver to place the splitters.
    """
    spark = conversations.sparkSession
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), ""))
    paths = stored(conversations.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["words"].cast("int")).alias("words")), "paths")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-paths.count() // shard_size))
    chosen = paths.select("path", "conv_id").orderBy(F.xxhash64("conv_id"), "conv_id").limit(shards * sample).collect()
    chosen = sorted({(bytes(r["path"]), r["conv_id"]) for r in chosen})
    skeleton = Skeleton(sorted({chosen[i * len(chosen) // shards] for i in range(1, shards)}) if chosen else [])
    known = spark.sparkContext.broadcast(skeleton)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.value.shard_of(p, c) for p, c in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)]
            yield pa.record_batch([pa.array(found, pa.int32()), *batch.columns], names=["shard", *batch.schema.names])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "words", "conv_id")), strict=True))
        held = []
        for row in walk_shard(rows, known.value):
            held.append(row)
            if len(held) >= 1 << 14:
                yield _table(held)
                held = []
        yield _table(held)

    placed = paths.mapInArrow(place, "shard int, conv_id long, path binary, words array<int>")
    sorted_ = placed.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
    found = stored(sorted_.mapInArrow(walk, ROW), "nodes")

    partial = found.where(F.col("kind") == PARTIAL).groupBy("splitter", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    nodes = spark.createDataFrame(_finish(skeleton, partial.collect()), "splitter int, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    runs = found.where(F.col("kind") == ENDS).select("splitter", "depth", "conv_id", "ends").repartition("splitter", "depth")
    digests = runs.sortWithinPartitions("splitter", "depth", "conv_id").mapInArrow(_digest_runs, "splitter int, depth int, ends string")
    top = nodes.join(digests, ["splitter", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NOTHING)))

    # the skeleton is bounded by the splitters and their turns, so it can go to every task
    parents = F.broadcast(nodes.select("splitter", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")))
    hanging = found.where(F.col("kind") == HANGING).join(parents, ["splitter", "depth"]).withColumn("parent_conv_id", F.col("above"))
    parts = [found.where(F.col("kind") == DONE).withColumnRenamed("ends", "ends_sha256"), hanging.withColumnRenamed("ends", "ends_sha256"), top]
    out = parts[0].select(*NODE).unionByName(parts[1].select(*NODE)).unionByName(parts[2].select(*NODE))
    return out.withColumn("depth", F.col("depth").cast("long"))
