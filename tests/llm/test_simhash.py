import random
import re

import xxhash

from stationlake.llm import simhash
from tests.llm.texts import SCHEMA, documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints, bits):
    """Smallest id reachable, comparing all pairs."""
    root = {i: i for i in prints}
    find = lambda i: i if root[i] == i else find(root[i])
    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_fingerprints_match_the_definition(spark):
    rows = [(*r[:1], (r[1] or "").title() if r[0] % 2 and r[1] else r[1], *r[2:]) for r in documents()]
    found = simhash.fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == {r[0]: plain_fingerprint(r[1]) for r in rows}


def test_classes_match_all_pairs(spark):
    """Random fingerprints, chains of small changes, exact copies and one large group."""
    rng = random.Random(4)
    prints = []
    for _ in range(120):
        bits = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 6])):
            prints.append(bits)
            for b in rng.sample(range(64), rng.randint(0, 6)):
                bits ^= 1 << b
    centre = rng.getrandbits(64)
    prints += [centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)] + [0, 0, 15, 2**64 - 1]
    rows = {3 * i + 1: p for i, p in enumerate(rng.sample(prints, len(prints)))}
    df = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in rows.items()], "doc_id long, fingerprint long")
    expected = plain_classes(rows, 4)
    for per_shard in (4096, 20):
        found = simhash.near_duplicates(df, per_shard=per_shard).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert simhash.near_duplicates(df.where("false")).count() == 0
