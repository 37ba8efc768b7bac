"""Mix sources to target weights, exactly and in the same way every time.

Each source's documents fall into at most ``BLOCKS`` blocks by a hash of their id, laid
out in a permuted order. A source gives whole passes over its blocks and then blocks from
the front of that order until its target is met; the last document is cut to the words
still missing. How many blocks each output shard gets from each source is decided by a
splitting tree: at every node the left half of the shards draws its share of the remaining
blocks without replacement (multivariate hypergeometric), so quotas add up exactly. The
shards then take disjoint runs of each source's order and shuffle their own documents.

Sources and shards are the mixture's configuration: their product stays on the driver and
does not grow with the documents. A source that holds most rows is spread over its blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import stored
from stationlake.operators.joins import bounded_broadcast

BLOCKS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def fill_targets(sizes: list[int], weights: list[float], volume: float, most: float) -> list[float]:
    """Words each source should give: ``volume`` times all words shared by weight, no
    source above ``most`` times its own words; what is over goes to the others by weight."""
    left, open_ = volume * sum(sizes), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def split_quotas(quotas: list[int], shards: int, seed: int = 0) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows): row sums differ by at most
    one, column sums are the quotas."""
    rng, out = np.random.default_rng(seed), np.zeros((shards, len(quotas)), np.int64)
    open_ = [(0, shards, np.array(quotas, np.int64))]
    while open_:
        a, b, blocks = open_.pop()
        if b - a == 1:
            out[a] = blocks
            continue
        mid = (a + b) // 2
        part = int(blocks.sum()) * (mid - a) // (b - a)
        left = rng.multivariate_hypergeometric(blocks, part, method="marginals") if blocks.sum() else blocks
        open_ += [(a, mid, left), (mid, b, blocks - left)]
    return out


def _between(low: int, x: Column, high: Column) -> Column:
    return F.greatest(F.lit(low), F.least(x, high))


def _block_of(id: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(id), F.lit(seed)), F.lit(BLOCKS))


def plan_mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (5, 2, 1),
             volume: float = 1.5, most: float = 2.0, shards: int = 64, seed: int = 0) -> DataFrame:
    """What the mix takes of every document.

    Returns ``id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words the
    source should give), ``taken`` (words it takes of this document, repeats counted) and
    ``draws`` (array of ``shard``, ``words``: one entry per time the document is used), and
    for ``draw_mix`` the document's ``block`` and whether the target ends inside it (``cut``).

    ``weights`` go to the sources by code point, repeating; a null source comes last and
    is a source of its own. A null text has size 0 and is never drawn, nor is an empty one.
    Repeated rows count each. Other columns are ignored.
    """
    spark = docs.sparkSession
    spread = F.xxhash64(F.col(id), F.lit(seed))
    sizes = stored(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               spread.alias("place"), _block_of(id, seed).alias("block")), "sizes")
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("words"))
    found = blocks.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("blocks")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"]))
    targets = fill_targets([r["words"] for r in found], [weights[i % len(weights)] for i in range(len(found))], volume, most)
    plan = [(r["source"], r["words"], t, int(t // r["words"]) if r["words"] else 0, r["blocks"]) for r, t in zip(found, targets, strict=True)]
    plan = spark.createDataFrame(plan, "of string, source_size long, target double, passes long, n_blocks long")
    plan = plan.withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))

    order = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed + 1)), "block")
    blocks = blocks.select("source", "block", "words", (F.row_number().over(order) - 1).alias("at"), (F.sum("words").over(order) - F.col("words")).alias("ahead"))
    blocks = blocks.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    touched = {r["source"]: r["n"] for r in blocks.groupBy("source").agg(F.sum(F.col("passes") + (F.col("ahead") < F.col("rest")).cast("long")).alias("n")).collect()}
    ends = split_quotas([touched[r["source"]] for r in found], shards, seed).cumsum(0).T.tolist()
    ends = spark.createDataFrame([(r["source"], e) for r, e in zip(found, ends, strict=True)], "of string, ends array<long>")
    blocks = blocks.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumnsRenamed({"source": "of", "block": "of_block", "words": "block_words"})

    inside = Window.partitionBy("source", "block").orderBy("place", "id")
    rows = sizes.withColumn("before", F.sum("size").over(inside) - F.col("size"))
    rows = rows.join(blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    last = _between(0, F.col("rest") - F.col("ahead") - F.col("before"), F.col("size"))
    words = F.concat(F.array_repeat("size", F.col("passes").cast("int")), F.array(last))
    shard = lambda k: F.size(F.filter("ends", lambda e: e <= k * F.col("n_blocks") + F.col("at")))
    draws = F.filter(F.transform(words, lambda w, k: F.struct(shard(k).alias("shard"), w.alias("words"))), lambda d: d["words"] > 0)
    open_ = F.col("rest") - F.col("ahead")
    return rows.select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target",
                       (F.col("passes") * F.col("size") + last).alias("taken"), draws.alias("draws"),
                       "block", ((open_ > 0) & (open_ < F.col("block_words"))).alias("cut"))


def draw_mix(docs: DataFrame, plan: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0,
             broadcast_rows: int = 1_000_000) -> DataFrame:
    """The mixed documents: a row per draw with the columns of ``docs``, one partition and
    shuffled order per shard. A document drawn for fewer words than it has is cut after
    that many, its words joined by one space.

    A block's documents are all drawn alike, but for the block in which a source's target ends.
    So the texts meet a short list of blocks, and only those of the last kind the plan's own
    rows; there, rows that share an id, or have none, are drawn as the one of them that the
    plan takes most of. ``seed`` is that of the plan.
    """
    names = docs.columns
    plan = stored(plan.select(F.col(id).alias("__id"), F.col(source).alias("__source"), F.col("block").alias("__block"), "cut", "size", "taken", "draws"), "mix-plan")
    blocks = plan.where("size > 0").groupBy("__source", "__block").agg(F.first("cut").alias("__cut"), F.first("draws.shard").alias("__shards"))
    here = F.col(source).eqNullSafe(F.col("__source")) & (_block_of(id, seed) == F.col("__block"))
    placed = docs.where(F.col(text).rlike(WORD)).join(bounded_broadcast(blocks, broadcast_rows), here)
    whole = placed.where("not __cut").select(*names, F.posexplode("__shards").alias("__copy", "__shard"))

    most = plan.where("cut and size > 0").groupBy(F.col("__id").alias("__of")).agg(F.max(F.struct("taken", "size", "draws")).alias("most"))
    draws = most.select("__of", F.col("most.size").alias("__size"), F.posexplode("most.draws").alias("__copy", "__draw"))
    partly = placed.where("__cut").join(bounded_broadcast(draws, broadcast_rows), F.col(id).eqNullSafe(F.col("__of")))
    part = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), F.col("__draw.words").cast("int")), " ")
    partly = partly.withColumn(text, F.when(F.col("__draw.words") < F.col("__size"), part).otherwise(F.col(text)))
    drawn = whole.unionByName(partly.select(*names, "__copy", F.col("__draw.shard").alias("__shard")))
    drawn = drawn.repartition("__shard").sortWithinPartitions("__shard", F.xxhash64(id, "__copy", F.lit(seed)))
    return drawn.select(*names)
