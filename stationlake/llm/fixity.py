"""Fixity audit of archive replicas with Merkle trees over offset ranges.

The leaves of a file's tree are its ranges of ``range_bytes`` bytes; a leaf's digest covers
offset and SHA-256 of every record that starts there, in order. Each further level covers
``FANOUT`` ranges of the one below. An audit compares the top digests of two replicas and
goes down only where they differ, so sound files cost one comparison each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storage import stored

FANOUT = 16


def record_digests(records: DataFrame, file: str = "file", offset: str = "offset", record: str = "record") -> DataFrame:
    """``file``, ``offset`` and ``digest`` of every record; a null record has the digest of
    an empty one. Records without file or offset have no place in an archive and are left
    out; other columns are ignored."""
    body = F.coalesce(F.col(record).cast("binary"), F.lit(b""))
    rows = records.where(F.col(file).isNotNull() & F.col(offset).isNotNull())
    return rows.select(F.col(file).alias("file"), F.col(offset).cast("long").alias("offset"), F.unhex(F.sha2(body, 256)).alias("digest"))


def _combine(rows: DataFrame, at: Column, place: str) -> DataFrame:
    """One digest per file and range over what lies in it, in order of place."""
    inside = F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), "digest")))
    text = F.array_join(F.transform(inside, lambda x: F.concat_ws(":", x["place"], F.hex(x["digest"]))), ",")
    return rows.groupBy("file", at.alias("at")).agg(F.unhex(F.sha2(text, 256)).alias("digest"))


def merkle_levels(digests: DataFrame, levels: int, range_bytes: int = 1 << 20) -> list[DataFrame]:
    """The tree's levels from the leaves to the top: ``file``, ``at`` (range number),
    ``digest``. A node combines the records of one range or at most FANOUT nodes."""
    tree = [stored(_combine(digests, F.floor(F.col("offset") / range_bytes), "offset"), "tree")]
    for _ in range(levels):
        tree.append(_combine(tree[-1], F.floor(F.col("at") / FANOUT), "at"))
    return tree


def _differing(ours: DataFrame, theirs: DataFrame, place: str) -> DataFrame:
    """Places whose digests differ or that one side lacks."""
    a = ours.select("file", place, F.col("digest").alias("ours"))
    b = theirs.select("file", place, F.col("digest").alias("theirs"))
    return a.join(b, ["file", place], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit_replica(original: DataFrame, replica: DataFrame, range_bytes: int = 1 << 20, **columns: str) -> DataFrame:
    """The records on which two replicas disagree: ``file``, ``offset``, ``problem``
    (``changed``, ``missing`` from the replica or ``extra`` in it) and both digests in hex.

    Both inputs are as for ``record_digests``, which takes the column names. Repeated
    records at one offset are compared as one, in order of digest. Two empty archives, or
    equal ones, give no rows.
    """
    sides = []
    for records in (original, replica):
        one = record_digests(records, **columns).groupBy("file", "offset").agg(F.array_sort(F.collect_list("digest")).alias("all"))
        whole = F.when(F.size("all") == 1, F.get("all", F.lit(0))).otherwise(F.unhex(F.sha2(F.array_join(F.transform("all", F.hex), ","), 256)))
        sides.append(stored(one.select("file", "offset", whole.alias("digest")), "digests"))
    end = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels = 0
    while end // range_bytes >= FANOUT**levels:
        levels += 1
    ours, theirs = (merkle_levels(side, levels, range_bytes) for side in sides)
    damaged = _differing(ours[-1], theirs[-1], "at").select("file", "at")
    for a, b in list(zip(ours, theirs, strict=True))[-2::-1]:
        above = damaged.select("file", F.col("at").alias("above"))
        below = [x.withColumn("above", F.floor(F.col("at") / FANOUT)).join(above, ["file", "above"], "semi") for x in (a, b)]
        damaged = _differing(*below, "at").select("file", "at")
    inside = [x.withColumn("at", F.floor(F.col("offset") / range_bytes)).join(damaged, ["file", "at"], "semi") for x in sides]
    problem = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return _differing(*inside, "offset").select("file", "offset", problem.alias("problem"), F.lower(F.hex("ours")).alias("original_sha256"), F.lower(F.hex("theirs")).alias("replica_sha256"))
