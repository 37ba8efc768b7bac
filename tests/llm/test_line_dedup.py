import random

import pytest

from stationlake.llm import line_dedup
from tests.llm.texts import SCHEMA, documents


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, n):
    chars = list(line)
    for _ in range(n):
        at, kind = rng.randrange(len(chars) + 1), rng.randrange(3)
        chars[at : at + (kind > 0)] = rng.choice("abé ") if kind < 2 else ""
    return "".join(chars)


def test_the_banded_distance_and_the_keys_find_all_near_pairs():
    rng = random.Random(3)
    for edits in (1, 2, 3):
        for _ in range(3000):
            a = "".join(rng.choices("abé ", k=rng.randint(0, 40)))
            b = edited(rng, a, rng.randint(0, edits + 2))
            near = distance(a, b) <= edits
            assert line_dedup.within(a, b, edits) == line_dedup.within(b, a, edits) == near, (a, b, edits)
            long, short = sorted((a, b), key=len, reverse=True)
            if 0 < distance(a, b) <= min(edits, len(short) // 5):
                n, keys = line_dedup.segment_keys(short, edits, 5)
                assert set(keys[:n]) & set(line_dedup.segment_keys(long, edits, 5)[1]), (a, b, edits)


@pytest.mark.parametrize("block", [10_000, 3])
def test_kept_lines_match_a_comparison_with_all_earlier_lines(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK", block)
    rng = random.Random(5)
    base = ["".join(rng.choices("abcdefgh é", k=rng.choice([rng.randint(1, 24), rng.randint(15, 60)]))) for _ in range(60)]
    rows = [(1000 - i, "\n".join(edited(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 3])) for _ in range(rng.randint(1, 6)))) for i in range(150)]
    rows += [r[:2] for r in documents(12)[12:] if r[0] not in dict(rows) and len(r[1] or "") < 6000]
    rows += [(2000, "same\n\nsame\n \nsame"), (2001, None), (2002, "\n")]
    earlier, expected = [], {}
    for doc, text in sorted(rows):
        for n, line in enumerate((text or "").split("\n")):
            if not line.encode().split():
                continue
            reach = lambda e: min(2, len(line) // 10, len(e) // 10)
            if not any(line == e or abs(len(line) - len(e)) <= reach(e) and distance(line, e) <= reach(e) for e in earlier):
                expected.setdefault(doc, []).append(n)
            earlier.append(line)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, line int")
    kept = line_dedup.kept_lines(docs)
    assert {r["doc_id"]: r["kept"] for r in kept.collect()} == expected
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_lines(docs, kept).collect()}
    assert set(left) == set(expected) and left[2000] == "same\n\n "
    assert line_dedup.kept_lines(docs.where("false")).count() == 0
    assert spark.createDataFrame(documents(6), SCHEMA).transform(line_dedup.kept_lines).count() > 0


def test_lines_that_share_a_segment_are_compared_in_bounded_groups(spark, monkeypatch):
    """Made-up lines with one beginning and differing ends; the last is near the first."""
    compare = line_dedup._compare

    def bounded(*reach):
        run = compare(*reach)

        def checked(frames):
            for frame in frames:
                assert (frame.groupby(["key", "low", "high"]).size() <= 40).all()
                yield from run(iter([frame]))

        return checked

    monkeypatch.setattr(line_dedup, "BLOCK", 20)
    monkeypatch.setattr(line_dedup, "_compare", bounded)
    rng = random.Random(7)
    lines = ["the same beginning of a line " + "".join(rng.choices("abcdefghijklmnop", k=30)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate([*lines, lines[0][:-1] + "z"])), "doc_id long, text string")
    assert {r["doc_id"] for r in line_dedup.kept_lines(docs).collect()} == set(range(150))
