"""Secrets and linked credential parts. All keys, names and addresses are made up."""

import random
import re

from stationlake.llm.credentials import STRONG, find_credentials
from tests.llm.texts import SCHEMA, documents

KEY = "AKIA" + "Q7" * 8
RANDOM = "aZ3kP9xQ7vL2mN8bR4tY"


def parts(spark, *texts):
    found = find_credentials(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    return [[(s["kind"], t[s["start"] : s["end"]]) for s in r["spans"]] for t, r in zip(texts, sorted(found), strict=True)]


def test_weak_parts_need_a_counterpart(spark):
    user, host = "user = carla", "https://db.example.org/x"
    got = parts(spark, f"ü {user} and {RANDOM}", RANDOM, f"{user} {host}", f"{RANDOM} at {host}", f"{user}\n \n{RANDOM}",
                f"{user} {'word ' * 60}{RANDOM}", f"{KEY}\n{RANDOM}", f"{host} password: hunter22", f"{'z' * 30} {host}")
    assert got == [[("identifier", user), ("secret", RANDOM)], [], [], [("secret", RANDOM), ("endpoint", host)], [], [],
                   [("access", KEY), ("secret", RANDOM)], [("endpoint", host), ("assign", "password: hunter22")], []]


def test_a_text_with_very_many_parts(spark):
    text = "\n".join(f"user=name{i} {RANDOM}{i}" if i % 2 else f"\nuser=lone{i}\n" for i in range(40_000))
    [found] = parts(spark, text)
    assert len(found) == 40_000 and not any("lone" in t for _, t in found)


def test_basic_spans_of_every_row(spark):
    rng = random.Random(2)
    pieces = ["token", "SECRET", "api_key", "apikey", "=", ":", " ", '"', "'", "abc", "x=y", KEY, "AKIAAKIA", "0123456789abcdef", "deadbeef" * 3, "ſecret", "\n", "é"]
    rows = documents(30) + [(5000 + i, "".join(rng.choices(pieces, k=60)), "en", None, 0, "", 0) for i in range(300)]
    rows += [rows[3], (None, f"token={RANDOM}", None, None, 0, "", 0)]
    plain = {"assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             "access": ("(AKIA[A-Z0-9]+)", 20), "hex": ("([0-9a-f]+)", 24)}
    assert list(plain) == list(STRONG)

    def wanted(text):
        found = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, least)) in enumerate(plain.items()) for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        return [(kind, a, b) for a, _, kind, b in sorted(found)]

    got = find_credentials(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r["doc_id"], [tuple(s) for s in r["base"]]) for r in got), key=str) == sorted(((r[0], wanted(r[1])) for r in rows), key=str)
    assert all({tuple(s) for s in r["base"]} <= {tuple(s) for s in r["spans"]} for r in got)
    assert find_credentials(spark.createDataFrame([], SCHEMA)).count() == 0
