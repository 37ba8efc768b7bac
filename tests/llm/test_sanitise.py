import math
import re

from stationlake.llm import sanitise
from tests.llm.texts import SCHEMA, documents


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """The four patterns as stated, leftmost and without overlap."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m[0])]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


# Made-up addresses and numbers; the card numbers are the usual test numbers.
ODD = [
    "é🙂 ann@mail.example.com, bob_x@a.b_c@d.e.f @x.y a@b a@b. a@b.c.",
    "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.0255 1.2.3 001.002.003.004 1..2.3.4",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 378282246310005 4111  1111 0000000000000000",
    "+49 (30) 123-4567 +1 2 +123456789 +1234567890123456 +1(2)3.4-5 6 7 8 9 x+1 555 010 9999+1 555 010 8888",
    "a." * 3000 + "a@" + "b." * 3000 + "c", "1 " * 20000, "1" * 30000, "+1" + "(" * 20000, "." * 30000 + "@x",
]


def test_base_spans_match_the_patterns_as_stated(spark):
    rows = documents(12) + [(5000 + i, t, "en", None, 1, "", 1) for i, t in enumerate(ODD)]
    found = sanitise.sanitise(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["base"]] for r in found} == {r[0]: plain_spans(r[1]) for r in rows}
    assert sanitise.sanitise(spark.createDataFrame([], SCHEMA)).count() == 0


def test_terms_that_reveal_an_entity_are_found_and_replaced(spark):
    """Made-up lines: one address always near a rare name and often near a common word."""
    rows = [(i, f"Line {'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]} about weather with common words") for i in range(100)]
    rows += [(200 + i, f"Write{'xyzwv'[i] * 3} to Grendel, zoë@ or kim.1@mail.example.com about weather\nnothing") for i in range(5)]
    rows += [(300, "Grendel alone"), (301, None), (302, "kim.1@mail.example.com met GRENDEL")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sanitise.sanitise(docs)
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found.collect()}
    assert spans[302] == [(0, 22, "email"), (27, 34, "removed_term")] or spans[302] == [(0, 22, "email"), (27, 34, "general_term")]
    assert spans[300] == spans[301] == spans[0] == []
    clean = {r["doc_id"]: r["text"] for r in sanitise.redact(docs, found).collect()}
    assert clean[302] in ("<email> met ", "<email> met G*") and clean[300] == "Grendel alone" and clean[301] is None
    assert "about weather\nnothing" in clean[200]


def test_a_term_beside_an_entity_of_a_single_line_is_found(spark):
    """Made-up lines: an address and a rare name that stand together once, among common words."""
    rows = [(i, f"common words about weather {'abcdefghij'[i % 10] * 4}") for i in range(400)]
    rows = [(i, f"{text}\nnumber {i}") for i, text in rows] + [(900, "common words by Grendel kim.2@mail.example.com about weather\nGrendel")]
    found = sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0").collect()
    assert [(r["doc_id"], [tuple(s)[:2] for s in r["spans"]]) for r in found] == [(900, [(16, 23), (24, 46), (61, 68)])]


def test_lines_with_a_term_are_counted_exactly(spark):
    """Made-up lines: the term stands in as many lines as just keep it below the threshold, each
    copied to several documents."""
    letters = lambda i: "".join("abcdefghij"[int(d)] for d in f"{i:04}")
    lines = ["Grendel kim.3@mail.example.com"] + [f"Grendel {letters(i)}" for i in range(299)] + [letters(i) for i in range(700)]
    docs = spark.createDataFrame([(3 * i + k, line) for i, line in enumerate(lines) for k in range(3)], "id long, text string")
    share = 1 - math.log2((1 + 1 / 1000) / 301) / math.log2(1 / 1000)
    for threshold, found in ((share - 1e-6, 1), (share + 1e-6, 0)):
        assert sanitise.revealing_terms(docs, generalise=threshold, remove=2.0).count() == found


def word(i):
    return "".join("abcdefghij"[int(d)] for d in f"{i:05}")


def test_rare_words_beside_single_addresses_stay(spark):
    """Made-up lines: rare words once beside an address of their own host stay; a name that stands
    beside several addresses of one host goes, though each address stands in one line."""
    rows = [(i, f"common words {word(i)} about {word(i + 20000)} for ann{i}@{word(i)}.example.com") for i in range(200)]
    rows += [(1000 + i, f"common words about {word(i + 40000)}") for i in range(600)]
    rows += [(2000 + i, f"common words by Grendel for kim{i}@heorot.example.com") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [s for s in r["spans"] if s["kind"] != "email"] for r in sanitise.sanitise(docs).collect()}
    assert {i for i, terms in found.items() if terms} == {2000, 2001, 2002, 2003}
    assert all([tuple(s)[:2] for s in found[2000 + i]] == [(16, 23)] for i in range(4))


def test_one_line_with_thousands_of_addresses(spark):
    """A made-up list of addresses in one line, between words: pairs of entity and term stay few."""
    line = " ".join(f"{word(i)} x{i}@{word(i)}.example.com" for i in range(10_000))
    docs = spark.createDataFrame([(1, line), (2, line.replace(" ", ",")), (3, "common words")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in sanitise.sanitise(docs).collect()}
    assert len(found[1]["base"]) == len(found[2]["base"]) == 10_000 and not found[3]["spans"]


def test_repeated_rows_and_rows_without_id(spark):
    """Made-up rows: equal rows, one id with two texts, and no id."""
    text = "by Grendel kim.2@mail.example.com about weather\nGrendel"
    rows = [(i, f"by number {word(i)} about weather") for i in range(400)] + [(900, text)] * 3 + [(900, "other"), (None, text), (None, None)]
    found = sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 900 or doc_id is null").collect()
    assert sorted((r["doc_id"] or 0, len(r["base"]), len(r["spans"])) for r in found) == [(0, 0, 0), (0, 1, 1), (900, 0, 0)] + [(900, 1, 3)] * 3
