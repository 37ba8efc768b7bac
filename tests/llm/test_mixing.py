from collections import Counter, defaultdict

import numpy as np

from stationlake.llm.mixing import draw_mix, fill_targets, plan_mix, split_quotas
from tests.llm.texts import SCHEMA, documents


def test_targets_stop_at_twice_the_source_and_share_the_excess():
    assert fill_targets([100, 1000, 1900], [5, 4, 1], 1.5, 2) == [200, 2000, 2300]
    assert fill_targets([0, 10], [5, 2], 1.5, 2) == [0, 15]
    assert fill_targets([0, 0], [5, 2], 1.5, 2) == [0, 0]
    assert fill_targets([], [], 1.5, 2) == []


def test_the_splitting_tree_keeps_quotas_and_even_shards():
    parts = split_quotas([1000, 3, 0, 517], 7)
    assert parts.sum(0).tolist() == [1000, 3, 0, 517] and np.ptp(parts.sum(1)) <= 3
    assert (parts == split_quotas([1000, 3, 0, 517], 7)).all()


def test_each_source_gives_its_target_and_reruns_agree(spark):
    docs = spark.createDataFrame(documents(400), SCHEMA)
    plan = plan_mix(docs, shards=5)
    rows = plan.collect()
    assert len(rows) == docs.count()
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len((r_text := {d[0]: d[1] for d in documents(400)}[r["doc_id"]] or "").encode().split()), r_text
        assert 0 <= r["taken"] <= 2 * r["size"] and r["taken"] == sum(d["words"] for d in r["draws"])
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        assert all(0 <= d["shard"] < 5 for d in r["draws"])
    assert set(target) == {"web", "books", "ß", None}
    for source, words in target.items():
        assert abs(taken[source] - words) <= 1
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    assert sorted(map(str, plan_mix(docs, shards=5).collect())) == sorted(map(str, rows))

    mixed = draw_mix(docs, plan).collect()
    words = defaultdict(int)
    for r in mixed:
        words[r["doc_id"]] += len(r["text"].encode().split())
    assert words == {r["doc_id"]: r["taken"] for r in rows if r["taken"]}
    assert list(mixed[0].asDict()) == docs.columns


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert plan_mix(docs).count() == 0
