"""Byte-level BPE by merge replay over the distinct pieces of many texts at once.

Texts are split into pieces by the tokenizer's pattern. The distinct pieces of a slice of
the corpus are laid end to end with an inverted index from mergeable token pair to the
places where it stands. Merges are then replayed in rank order: each takes the places of
its pair, joins them and looks only at the two neighbours of each place. A piece is so
encoded once per slice, however often it occurs; which slice it lies in never changes
its tokens. Pieces are kept from slice to slice in two generations of bounded size: when
the younger one is full it becomes the older one, and what is not used again goes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.tokens import release_memory, slices, text_offsets

# The split pattern of the public 50k byte-level BPE vocabularies; white space is the
# Unicode property, which ``\s`` stands for in them.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def read_vocabulary(spark: SparkSession, path: str) -> list[bytes]:
    """Token bytes by rank from a ``.tiktoken`` file: lines of base64 bytes and rank."""
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path) as file:
            lines = file.read().splitlines()
    ranks = [line.split() for line in lines if line.strip()]
    vocabulary = [b""] * (max(int(r) for _, r in ranks) + 1)
    for token, rank in ranks:
        vocabulary[int(rank)] = base64.b64decode(token)
    return vocabulary


class MergeReplay:
    """Encodes distinct pieces by replaying the vocabulary's merges over all of them."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.rank = {token: i for i, token in enumerate(vocabulary) if token}
        self.of_byte = [self.rank[bytes([b])] for b in range(256)]
        self.base = len(vocabulary)
        self.merges = {}
        for token, i in self.rank.items():
            for cut in range(1, len(token)):
                left, right = self.rank.get(token[:cut]), self.rank.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left * self.base + right] = i

    def encode(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Each piece with its token ids as little-endian unsigned 32-bit integers."""
        out, split, lengths = {}, [], []
        token, after, before, places = [], [], [], {}
        merges, base, of_byte = self.merges, self.base, self.of_byte
        for piece in pieces:
            raw = piece.encode()
            whole = self.rank.get(raw)
            if whole is not None:
                out[piece] = whole.to_bytes(4, "little")
                continue
            split.append(piece)
            lengths.append(len(raw))
            at, last = len(token), None
            for b in raw:
                own = of_byte[b]
                if last is not None and (rank := merges.get(last * base + own)) is not None:
                    places.setdefault(rank, []).append(at - 1)
                token.append(own)
                before.append(at - 1)
                at += 1
                after.append(at)
                last = own
            before[at - len(raw)] = -1
            after[-1] = -1
        self._replay(token, after, before, places)
        flat = np.array(token, np.int64)
        alive = flat >= 0
        packed = flat[alive].astype("<u4").tobytes()
        ends = np.concatenate([[0], np.cumsum(alive)])[np.cumsum(lengths, dtype=np.int64)].tolist()
        start = 0
        for piece, end in zip(split, ends, strict=True):
            out[piece] = packed[4 * start : 4 * end]
            start = end
        return out

    def _replay(self, token: list[int], after: list[int], before: list[int], places: dict[int, list[int]]) -> None:
        merges, base = self.merges, self.base
        ranks = list(places)
        heapify(ranks)
        while ranks:
            rank = heappop(ranks)
            todo = sorted(places.pop(rank))
            for done, at in enumerate(todo, 1):
                left, right = token[at], after[at]
                if left < 0 or right < 0 or merges.get(left * base + token[right]) != rank:
                    continue
                token[at], token[right] = rank, -1
                following = after[at] = after[right]
                lower = False
                if following >= 0:
                    before[following] = at
                    new = merges.get(rank * base + token[following])
                    if new is not None:
                        lower |= new < rank
                        if new in places:
                            places[new].append(at)
                        else:
                            places[new] = [at]
                            heappush(ranks, new)
                previous = before[at]
                if previous >= 0:
                    new = merges.get(token[previous] * base + rank)
                    if new is not None:
                        lower |= new < rank
                        if new in places:
                            places[new].append(previous)
                        else:
                            places[new] = [previous]
                            heappush(ranks, new)
                if lower and done < len(todo):  # an earlier merge has become possible: it goes first
                    places[rank] = todo[done:]
                    heappush(ranks, rank)
                    break

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian 32-bit token ids stand for."""
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_batches(batches: Iterable[pa.RecordBatch], vocabulary: list[bytes], pattern: str = PATTERN,
                   remembered: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Batches (``id``, ``ids``, ``decoded``) of batches of ids and texts; see ``encode_texts``.

    Only the pieces of one slice exist at a time, and what was remembered is handed back at
    the end, so that a worker between two jobs holds little.
    """
    replay, split = MergeReplay(vocabulary), regex.compile(pattern)
    known, older, size = {}, {}, 0
    for batch in batches:
        release_memory()
        for a, b in slices(text_offsets(batch.column(1)), 1 << 18):
            pieces = [split.findall(t.as_py() or "") for t in batch.column(1)[a:b]]
            if size > remembered:
                known, older, size = {}, known, 0
            missing = set().union(*pieces).difference(known)
            again = {p: older[p] for p in missing if p in older}
            known |= again
            known |= replay.encode(missing.difference(again))
            size += sum(map(len, missing)) + 200 * len(missing)
            ids = [b"".join(map(known.__getitem__, p)) for p in pieces]
            del pieces, missing, again
            yield pa.record_batch([batch.column(0)[a:b], pa.array(ids, pa.binary()),
                                   pa.array(map(replay.decode, ids), pa.binary())], names=["id", "ids", "decoded"])
        del batch
    known.clear()
    older.clear()
    release_memory()


def encode_texts(docs: DataFrame, vocabulary: list[bytes], id: str = "doc_id", text: str = "text",
                 pattern: str = PATTERN, remembered: int = 32 << 20) -> DataFrame:
    """One row per document: ``id``, ``ids`` (binary: little-endian unsigned 32-bit token
    ids) and ``decoded`` (binary: the bytes the ids decode to, equal to the text).

    A null text is an empty one and has no tokens. Repeated rows give repeated rows; other
    columns are ignored. No special tokens. Work is done in slices of about 256 KB of text;
    a single longer text is one slice. ``remembered`` bounds the bytes of either generation
    of known pieces, a piece counting as its length and 200 more.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(batches, tokens.value, pattern, remembered)

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    encoded = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, decoded binary")
    return encoded.withColumnRenamed("id", id)
