"""Duplicate lines up to a few edits: a segment-partition edit join.

A line goes if it equals an earlier line or lies within a few edits of one; earlier means a
smaller document id, or a smaller line number in the same document. The shorter of two lines
sets how many edits they may be apart: one for every ten of its characters, up to a limit.
Exact copies are settled first, by digest. For the rest, a line is cut into one segment more
than it may have edits: one of them is then still intact in the other line, at a place that
both lengths bound. Each line so has one index key per segment and a few probe keys per
shorter length; only lines that share a key are compared, by a banded bit-parallel edit
distance.

Keys are sorted, not joined: a run of equal keys is passed on as its lines, never as all their
pairs. Its lines are numbered into blocks of a fixed size, and each pair of blocks is compared
by itself, so a segment that very many lines share is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.quality import SPACES
from stationlake.llm.storage import stored
from stationlake.llm.tokens import release_memory, slices, text_offsets
from stationlake.operators.joins import bounded_broadcast

BLOCK = 10_000


def edits_allowed(length: int, max_edits: int, chars_per_edit: int) -> int:
    """How many edits a line of this length may be away from a longer or equally long one."""
    return min(max_edits, length // chars_per_edit)


def segment(length: int, i: int, edits: int) -> tuple[int, int]:
    """Start and size of segment i of a line: even sizes, the longer ones last."""
    size, longer = divmod(length, edits + 1)
    extra = max(0, i - (edits + 1 - longer))
    return i * size + extra, size + (i >= edits + 1 - longer)


def segment_keys(line: str, max_edits: int, chars_per_edit: int) -> tuple[int, list[int]]:
    """Hashes of the line's own segments, then of every substring that may be a segment of
    a shorter line within reach, and how many are its own. A line too short for an edit has none."""
    own, probes = [], []
    for length in range(len(line), max(-1, len(line) - max_edits - 1), -1):
        shift, edits = len(line) - length, edits_allowed(length, max_edits, chars_per_edit)
        if not edits or shift > edits:
            break
        for i in range(edits + 1):
            start, size = segment(length, i, edits)
            low = max(0, start - i, start + shift - (edits - i))
            high = min(len(line) - size, start + i, start + shift + (edits - i))
            for at in range(low, high + 1):
                key = xxhash.xxh64_intdigest(f"{length} {i} {line[at : at + size]}") - 2**63
                (own if not shift and at == start else probes).append(key)
    return len(own), list(dict.fromkeys(own + probes))


def within(a: str, b: str, edits: int) -> bool:
    """Whether two strings are at most ``edits`` insertions, deletions or changes apart."""
    if abs(len(a) - len(b)) > edits:
        return False
    same, step = 0, min(len(a), len(b))
    while step:  # skip the common beginning by halving steps
        if a[same : same + step] == b[same : same + step] and same + step <= min(len(a), len(b)):
            same += step
        else:
            step //= 2
    a, b = a[same:], b[same:]
    if not a or not b:
        return len(a) + len(b) <= edits
    # One column of the distance matrix per character of b, kept as the differences of
    # neighbouring cells within ``edits`` rows of the diagonal: bit k is row column - edits + k.
    width = 2 * edits + 1
    full, up, down, distance = (1 << width) - 1, (1 << width) - (1 << edits), 0, min(edits, len(a))
    rows: dict[str, int] = {}
    for i, c in enumerate(a[: len(b) + edits]):
        rows[c] = rows.get(c, 0) | 1 << i
    last_row = len(a) - 1
    for column, c in enumerate(b):
        at = column - edits
        found = rows.get(c, 0)
        match = (found >> at if at >= 0 else found << -at) & full
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = (down | ~(diagonal | up)) & full, diagonal & up
        bottom = column + edits
        if bottom <= last_row:
            distance += not diagonal >> (width - 1) & 1
        else:
            row = last_row - at
            distance += (right_up >> row & 1) - (right_down >> row & 1)
        diagonal >>= 1
        up, down = (right_down | ~(diagonal | right_up)) & full, diagonal & right_up
        if distance > edits + max(0, len(b) - column + edits):
            return False
    return distance <= edits


def _lines(max_edits: int, chars_per_edit: int):
    """Rows (digest, id, line, own, keys) of every line with a visible character; a batch gives
    equal lines once, with their first place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[bytes, tuple] = {}
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for n, line in enumerate((text.as_py() or "").split("\n")):
                    if line and not line.encode().isspace():
                        digest = xxhash.xxh3_128_digest(line)
                        known = first.get(digest)
                        if known is None:
                            first[digest] = doc, n, *segment_keys(line, max_edits, chars_per_edit)
                        elif (doc, n) < known[:2]:
                            first[digest] = doc, n, *known[2:]
            found = list(first.values())
            yield pa.record_batch([pa.array(first, pa.binary()), pa.array([f[0] for f in found], pa.int64()),
                                   pa.array([f[1] for f in found], pa.int32()), pa.array([f[2] for f in found], pa.int32()),
                                   pa.array([f[3] for f in found], pa.list_(pa.int64()))], names=["digest", "id", "line", "own", "keys"])
            batch = text = first = found = None
            release_memory()

    return run


def _shared_keys(size: int):
    """Of rows (key, probe, id, line) sorted in that order, those whose key a line's own
    segment and another line have, with the block of ``size`` lines of the key they are in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, key, own, n = None, None, False, 0
        names, types = ["key", "block", "own", "id", "line"], (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int32())

        def numbered(rows: list[tuple]) -> pa.RecordBatch:
            nonlocal key, own, n
            out = []
            for k, probe, doc, line in rows:
                if k != key:
                    key, own, n = k, False, 0
                own |= not probe
                if own:
                    out.append((k, n // size, not probe, doc, line))
                    n += 1
            return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*out, strict=True)) or [[]] * 5, types, strict=True)], names=names)

        for batch in batches:
            rows = batch if last is None else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            keys = rows.column(0).to_numpy()
            last = rows.slice(len(keys) - 1)
            pair = keys[1:] == keys[:-1]
            # The last row waits for the next batch: its key may go on there.
            keep = np.flatnonzero((pair | np.concatenate([[keys[0] == key], pair[:-1]])) if len(pair) else [])
            yield numbered(list(zip(*(c.to_pylist() for c in rows.take(pa.array(keep, pa.int64())).columns), strict=True)))
        if last is not None and last.num_rows and last.column(0)[0].as_py() == key:
            yield numbered([tuple(c[0].as_py() for c in last.columns)])
        batch = rows = last = keys = None
        release_memory()

    return run


def _block_pairs(rows: DataFrame, shared: DataFrame, broadcast_rows: int) -> DataFrame:
    """``rows`` once for each pair (``low``, ``high``) of blocks of their key that has their
    own block and, in ``low``, a line's own segment."""
    long = shared.groupBy(F.col("key").alias("of")).agg(F.max("block").alias("last"), F.max(F.when(F.col("own"), F.col("block"))).alias("last_own"))
    long = bounded_broadcast(stored(long.where("last > 0"), "long-keys"), broadcast_rows)
    zero = F.lit(0).cast("long")
    rows = rows.join(long, F.col("key") == F.col("of"), "left")
    other = F.explode(F.sequence(zero, F.coalesce("last", zero))).alias("other")
    rows = rows.select("key", "block", "own", "id", "line", "text", "last_own", other)
    rows = rows.where(F.least("block", "other") <= F.coalesce("last_own", zero))
    return rows.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "own", "id", "line", "text")


def _letters(line: str) -> int:
    """Which characters (modulo 64) occur an odd number of times: an edit changes two bits."""
    codes = np.frombuffer(line.encode("utf-32-le"), "<u4") & 63
    return int(np.packbits(np.bincount(codes, minlength=64) & 1 == 1, bitorder="little").view("<u8")[0])


def _compare(max_edits: int, chars_per_edit: int):
    """Lines of one key and pair of blocks, in order: those within reach of an earlier one.
    Lines of the same block are compared only where it is paired with itself."""

    def later(group: pd.DataFrame) -> list[bool]:
        text, own, block = group["text"].tolist(), group["own"].to_numpy(), group["block"].to_numpy()
        alone = group["low"].iloc[0] == group["high"].iloc[0]
        reach = [edits_allowed(len(t), max_edits, chars_per_edit) for t in text]
        if len(text) < 9:
            return [any((own[i] or own[j]) and (alone or block[i] != block[j]) and within(text[j], text[i], min(reach[i], reach[j])) for j in range(i)) for i in range(len(text))]
        length, letters, edits = np.array([len(t) for t in text]), np.array([_letters(t) for t in text], np.uint64), np.array(reach)
        gone = []
        for i, t in enumerate(text):
            least = np.minimum(edits[:i], edits[i])
            near = (np.abs(length[:i] - length[i]) <= least) & (np.bitwise_count(letters[:i] ^ letters[i]) <= 2 * least) & (own[:i] | own[i]) & (alone | (block[:i] != block[i]))
            gone.append(any(within(text[j], t, min(reach[i], reach[j])) for j in np.flatnonzero(near)))
        return gone

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for frame in frames:
            frame = frame if waiting is None else pd.concat([waiting, frame], ignore_index=True)
            frame = frame.drop_duplicates(["key", "low", "high", "id", "line"], ignore_index=True)  # from repeated rows
            keys = frame[["key", "low", "high"]].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])) if len(frame) else np.zeros(1, np.int64)
            waiting = frame.iloc[starts[-1] :]
            gone = [g for a, b in zip(starts, starts[1:], strict=False) for g in later(frame.iloc[a:b])]
            yield frame.iloc[: starts[-1]].loc[np.array(gone, bool), ["id", "line"]]
        if waiting is not None and len(waiting):
            yield waiting.loc[later(waiting), ["id", "line"]]
        frame = waiting = None
        release_memory()

    return run


def kept_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", max_edits: int = 2, chars_per_edit: int = 10, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``id`` and ``kept`` (ascending numbers, from 0, of the lines that stay) of every
    document with at least one such line.

    Lines end at a newline. Lines without a visible character are never duplicates and are
    not listed. Two lines are duplicates if they are at most ``max_edits`` edits apart and the
    shorter has ``chars_per_edit`` characters for each. Null and empty texts have no lines. Rows of equal id and text are one document. Documents without
    an id are not compared and not listed; ``drop_lines`` keeps them whole. Other columns
    are ignored.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    lines = docs.mapInArrow(_lines(max_edits, chars_per_edit), "digest binary, id long, line int, own int, keys array<long>")
    first = stored(lines.groupBy("digest").agg(F.min(F.struct("id", "line", "own", "keys")).alias("first")).select("first.*"), "lines")
    keys = first.select("id", "line", "own", F.posexplode("keys").alias("n", "key"))
    keys = keys.select("key", (F.col("n") >= F.col("own")).alias("probe"), "id", "line").repartition("key").sortWithinPartitions("key", "probe", "id", "line")
    shared = stored(keys.mapInArrow(_shared_keys(BLOCK), "key long, block long, own boolean, id long, line int"), "shared-keys")

    wanted = shared.groupBy(F.col("id").alias("of")).agg(F.collect_set("line").alias("wanted"))
    found = docs.join(bounded_broadcast(wanted, broadcast_rows), F.col("id") == F.col("of"))
    found = found.select("id", "wanted", F.posexplode(F.split("text", "\n")).alias("line", "text")).where(F.array_contains("wanted", F.col("line"))).drop("wanted")
    rows = _block_pairs(shared.join(found, ["id", "line"]), shared, broadcast_rows)
    rows = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "id", "line")
    near = rows.mapInPandas(_compare(max_edits, chars_per_edit), "id long, line int").distinct()
    kept = first.join(near, ["id", "line"], "anti").groupBy("id").agg(F.sort_array(F.collect_list("line")).alias("kept"))
    return kept.withColumnRenamed("id", id)


def drop_lines(docs: DataFrame, kept: DataFrame, id: str = "doc_id", text: str = "text", broadcast_rows: int = 1_000_000) -> DataFrame:
    """``docs`` with only the lines that ``kept`` lists, and lines without a visible
    character between them. Documents without a line left go, those without an id stay whole.

    Only the numbers of the documents that lose a line are joined with the texts, by broadcast
    up to ``broadcast_rows`` of them.
    """
    names = docs.columns
    at = names.index(text)
    visible = F.size(F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != ""))
    lines = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("__of"), F.coalesce(visible, F.lit(0)).alias("__lines"))
    stay = kept.select(F.col(id).alias("__id"), F.col("kept").alias("__kept"))
    changed = lines.join(stay, F.col("__of") == F.col("__id"), "left").withColumn("__kept", F.coalesce("__kept", F.array().cast("array<int>")))
    changed = changed.where((F.size("__kept") < F.col("__lines")) | (F.size("__kept") == 0)).select("__of", "__kept").dropDuplicates(["__of"])
    docs = docs.join(bounded_broadcast(stored(changed, "changed-documents"), broadcast_rows), F.col(id) == F.col("__of"), "left")
    docs = docs.where(F.col("__of").isNull() | (F.size("__kept") > 0)).select(*names, "__kept")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(text_offsets(batch.column(at)), 1 << 22):
                part, out = batch.slice(a, b - a), []
                for value, stay in zip(part.column(at), part.column(len(names)), strict=True):
                    if not stay.is_valid:
                        out.append(value.as_py())
                        continue
                    stay = set(stay.as_py())
                    out.append("\n".join(x for n, x in enumerate(value.as_py().split("\n")) if n in stay or not x or x.encode().isspace()))
                columns = [*part.columns[:at], pa.array(out, pa.string()), *part.columns[at + 1 : len(names)]]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                part = value = out = columns = None
            batch = None
            release_memory()

    return docs.mapInArrow(run, docs.drop("__kept").schema)
