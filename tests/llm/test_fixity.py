from stationlake.llm.fixity import audit_replica

SCHEMA = "file string, offset long, record string, digest string, at int"


def test_only_damaged_records_are_reported(spark):
    """Made-up archives; the replica is deliberately corrupted in four places."""
    rows = [(f"f{k % 3}", 700 * k, f"record {k}" if k % 50 else None, "x", 1) for k in range(3000)]
    rows += [("f0", 0, "a repeat", "x", 1), (None, 5, "no file", "x", 1), ("f0", None, "no offset", "x", 1)]
    bad = {("f1", 700 * 1): "flipped", ("f2", 700 * 2999 - 700 * 0): None, ("f0", 700 * 1500): ""}
    replica = [r[:2] + (bad.get(r[:2], r[2]),) + r[3:] for r in rows if r[:2] != ("f1", 700 * 2200)] + [("f9", 10, "new file", "x", 1)]
    original, copy = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(replica, SCHEMA)
    for size in (1 << 20, 2000):
        found = {(r["file"], r["offset"]): r["problem"] for r in audit_replica(original, copy, size).collect()}
        expected = {("f1", 700): "changed", ("f1", 700 * 2200): "missing", ("f9", 10): "extra"}
        expected |= {k: "changed" for k in bad if dict((r[:2], r[2]) for r in rows).get(k) not in (None, "") and k in {r[:2] for r in rows}}
        assert found == expected
    assert audit_replica(original, original).count() == 0
    assert audit_replica(original.where("false"), original.where("false")).count() == 0
