"""Secrets in texts: single ones by pattern, and credentials whose parts stand together.

Keys with a telling form or name are reported wherever they stand. A user name, a random
looking word or a server address gives nothing away alone; such weak parts are reported only
where the parts complete each other: a secret with the identifier it belongs to or with the
place where it is used. Parts are joined if they lie in the same scope, a block of text without
an empty line, at most ``reach`` characters apart. Both sides are sorted, so that a text with
very many parts needs no pairs of them.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strong parts: pattern, and the group that must have the least length.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# Weak parts.
WEAK = {
    "identifier": re.compile(r"""\b(?:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.I | re.A),
    "secret": re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,128}(?![A-Za-z0-9+/_=-])"),
    "endpoint": re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,}""", re.A),
}
KINDS = [*STRONG, *WEAK]
# What each part counts as when parts are joined, and what completes it.
ROLE = {"assign": "secret", "access": "identifier", "hex": "secret"} | {k: k for k in WEAK}
COMPLETED_BY = {"identifier": ("secret",), "endpoint": ("secret",), "secret": ("identifier", "endpoint")}
EMPTY_LINE = re.compile(r"\n[\x20\t\r]*\n")
MIN_BITS = 3.5


class Part(NamedTuple):
    """A part of a credential: code points [start, end) of the text."""

    start: int
    end: int
    kind: str


def looks_random(word: str) -> bool:
    """Whether a word has digits, letters of both cases and many different characters."""
    if not (re.search("[0-9]", word) and re.search("[a-z]", word) and re.search("[A-Z]", word)):
        return False
    return -sum(n / len(word) * math.log2(n / len(word)) for n in Counter(word).values()) >= MIN_BITS


def strong_parts(text: str) -> list[Part]:
    """Secrets known by their form, leftmost and not overlapping within a kind."""
    return [Part(*m.span(), kind) for kind, (pattern, group, least) in STRONG.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def weak_parts(text: str, strong: list[Part]) -> list[Part]:
    """Possible parts outside the strong ones."""
    taken = sorted(strong)
    ends = [0]
    for part in taken:
        ends.append(max(ends[-1], part.end))
    free = lambda a, b: ends[bisect_left(taken, (b,))] <= a
    return [Part(*m.span(), kind) for kind, pattern in WEAK.items() for m in pattern.finditer(text)
            if (kind != "secret" or looks_random(m[0])) and free(*m.span())]


def linked(text: str, strong: list[Part], weak: list[Part], reach: int) -> list[Part]:
    """The weak parts that a part of a complementary role completes."""
    borders = [m.start() for m in EMPTY_LINE.finditer(text)]
    parts = {role: sorted(p for p in strong + weak if ROLE[p.kind] == role) for role in COMPLETED_BY}
    last = {role: [0] for role in parts}
    for role, found in parts.items():
        for part in found:
            last[role].append(max(last[role][-1], part.end))

    def completed(part: Part, role: str) -> bool:
        # the nearest ones before and after it decide; a border between lies before neither
        at = bisect_left(parts[role], (part.start,))
        before, after = last[role][at] if at else None, parts[role][at].start if at < len(parts[role]) else None
        scope = bisect_left(borders, part.start)
        near = before is not None and part.start - before <= reach and bisect_left(borders, before) == scope
        return near or after is not None and after - part.end <= reach and bisect_left(borders, after) == scope

    return [p for p in weak if any(completed(p, role) for role in COMPLETED_BY[ROLE[p.kind]])]


def find_credentials(docs: DataFrame, id: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``base`` (the strong parts) and ``spans`` (these and
    the weak parts that others complete), arrays of ``kind``, ``start``, ``end`` in code points,
    by start and then in the order of ``KINDS``.

    A null text is an empty one. Whole texts are read, whatever their length; ids may be null or
    repeated, as no row is compared with another. Other columns are ignored.
    """
    order = {kind: i for i, kind in enumerate(KINDS)}

    def listed(parts: list[Part]) -> list[dict]:
        return [{"kind": p.kind, "start": p.start, "end": p.end} for p in sorted(parts, key=lambda p: (p.start, order[p.kind]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            base, every = [], []
            for value in batch.column(1):
                content = value.as_py() or ""
                strong = strong_parts(content)
                weak = weak_parts(content, strong)
                base.append(listed(strong))
                every.append(listed(strong + linked(content, strong, weak, reach)) if weak else base[-1])
            yield pa.record_batch([batch.column(0), pa.array(base, spans), pa.array(every, spans)], names=["id", "base", "spans"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    span = "array<struct<kind: string, start: int, end: int>>"
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, base {span}, spans {span}")
    return found.withColumnRenamed("id", id)
