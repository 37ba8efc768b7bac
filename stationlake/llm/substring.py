"""Exact repeated passages: Rabin-Karp hashes of every window of consecutive words.

A word goes if some window of ``window`` words that covers it also starts earlier, in a
document with a smaller id or earlier in the same one. Windows are judged on the input.

Plan: documents are dealt to chunks of a bounded text size by a hash of their id. Each
chunk hashes every window and keeps, per distinct hash, its first document; these go to
merge tasks by hash range as packed sorted arrays (5 to 8 bytes a window instead of a
row each). A merge task answers with one bit per hash: whether another chunk holds it in
an earlier document. With the bits the chunk marks the repeated windows, merges them to
maximal intervals and cuts those. A window that a third of all documents hold is one
entry per chunk, never a group of rows. Texts are shuffled once.

Two windows count as equal if their 64-bit hashes are: among n windows about n**2 / 2**65
pairs are equal by chance.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.tokens import Powers, run_hashes, slices, text_bytes, word_hashes, words_of

_WORDS = Powers(0xC2B2AE3D27D4EB4F)


def _pack(values: np.ndarray) -> bytes:
    """64-bit values by byte plane: planes of equal bytes all but vanish in compression."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()


class _Chunk:
    """The windows of one chunk's documents, in order of document and place."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.sort_by("id")
        data, offsets = text_bytes(self.table.column("text"))
        n_words, hashes, starts, base = np.zeros(len(offsets) - 1, np.int64), [], [], 0
        for a, b in slices(offsets):
            words = words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            count = np.bincount(words.text, minlength=b - a)
            n_words[a:b] = count
            left = np.repeat(np.cumsum(count), count) - np.arange(len(words.start))
            first = np.flatnonzero(left >= window)
            hashes.append(run_hashes(word_hashes(words), first, first + window, _WORDS))
            starts.append(first + base)
            base += len(words.start)
        self.n_words = n_words
        self.starts = np.concatenate(starts or [np.zeros(0, np.int64)])
        found = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        self.distinct, self.first, self.at = np.unique(found, return_index=True, return_inverse=True)
        ends = np.cumsum(n_words)
        ids = self.table.column("id").to_numpy().astype(np.int64)
        self.ids = ids[np.searchsorted(ends, self.starts[self.first], "right")] if len(ids) else ids

    def ranges(self, ranges: int) -> np.ndarray:
        """Where each of ``ranges`` equal hash ranges begins in ``distinct``."""
        edges = [(k << 64) // ranges for k in range(1, ranges)]
        inner = np.searchsorted(self.distinct, np.array(edges, np.uint64))
        return np.concatenate([[0], inner, [len(self.distinct)]]).astype(np.int64)


def _hash_chunks(window: int, ranges: int):
    def run(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window)
        at, rows = chunk.ranges(ranges), []
        for k in np.flatnonzero(np.diff(at)):
            part = slice(at[k], at[k + 1])
            steps = np.diff(chunk.distinct[part], prepend=np.uint64(0))
            rows.append((table.column("chunk")[0].as_py(), int(k), _pack(steps), _pack(chunk.ids[part])))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                        names=["chunk", "part", "steps", "ids"])

    return run


def _merge(table: pa.Table) -> pa.Table:
    """For one hash range: a bit per chunk and hash, set if an earlier document has it."""
    hashes = [np.cumsum(_unpack(x.as_py()), dtype=np.uint64) for x in table.column("steps")]
    ids = np.concatenate([_unpack(x.as_py()) for x in table.column("ids")]).view(np.int64)
    flat = np.concatenate(hashes)
    order = np.lexsort((ids, flat))
    later = np.zeros(len(flat), bool)
    later[order[1:]] = flat[order[1:]] == flat[order[:-1]]
    bits = [np.packbits(x).tobytes() for x in np.split(later, np.cumsum([len(h) for h in hashes])[:-1])]
    return pa.table([table.column("chunk"), table.column("part"), pa.array(bits, pa.binary())],
                    names=["chunk", "part", "bits"])


def _cut(window: int, ranges: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(docs, window)
        at, later = chunk.ranges(ranges), np.zeros(len(chunk.distinct), bool)
        for k, bits in zip(answers.column("part").to_pylist(), answers.column("bits").to_pylist(), strict=True):
            n = at[k + 1] - at[k]
            later[at[k] : at[k + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
        repeated = later[chunk.at]
        repeated |= chunk.first[chunk.at] != np.arange(len(chunk.at))
        covers = np.zeros(chunk.n_words.sum() + 1, np.int64)
        np.add.at(covers, chunk.starts[repeated], 1)
        np.add.at(covers, chunk.starts[repeated] + window, -1)
        gone = np.cumsum(covers[:-1]) > 0
        out = {"id": [], "n_words": [], "removed": [], "kept": []}
        end = 0
        for doc, text, n in zip(chunk.table.column("id").to_pylist(), chunk.table.column("text"), chunk.n_words, strict=True):
            mine, end = gone[end : end + n], end + n
            words = (text.as_py() or "").encode().split()
            edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).astype(np.int8)))
            out["id"].append(doc)
            out["n_words"].append(int(n))
            out["removed"].append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
            out["kept"].append(b" ".join(compress(words, ~mine) if len(edges) else words).decode())
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([pa.array(out["id"], pa.int64()), pa.array(out["n_words"], pa.int64()),
                         pa.array(out["removed"], spans), pa.array(out["kept"], pa.string())], names=list(out))

    return run


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text",
                             window: int = 20, chunk_bytes: int = 4 << 20) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``removed`` (maximal word intervals
    ``start``, ``end``) and ``kept`` (the other words joined by one space).

    Null and empty texts have no words and keep an empty text; texts shorter than a window
    stay whole; of equal documents the one with the smallest id stays. ``id`` is unique
    and not null. Other columns are ignored. ``chunk_bytes`` of text are handled at once,
    so a task needs about 30 times as much memory, more only for a single longer text.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))
    hashes = docs.groupBy("chunk").applyInArrow(_hash_chunks(window, chunks), "chunk long, part long, steps binary, ids binary")
    answers = hashes.groupBy("part").applyInArrow(_merge, "chunk long, part long, bits binary")
    cut = docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _cut(window, chunks), "id long, n_words long, removed array<struct<start:long,end:long>>, kept string")
    return cut.withColumnRenamed("id", id)
