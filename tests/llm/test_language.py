import os

import numpy as np
import pyarrow as pa

from stationlake.llm import language
from stationlake.llm.queries import document_languages


def test_gradients_match_small_differences():
    """Backpropagation through time against numeric derivatives of the loss."""
    rng = np.random.default_rng(0)
    shapes = {"in_ahead": (256, 9), "ahead": (3, 9), "in_back": (256, 9), "back": (3, 9), "out": (6, 2), "bias": (2,)}
    weights = {k: rng.standard_normal(s) * 0.5 for k, s in shapes.items()}
    codes, label = rng.integers(97, 101, (4, 5)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss():
        p = language._probabilities(weights, codes)[0]
        return -np.log(p[np.arange(4), :, label]).sum()

    keep = {}
    p, _ = language._probabilities(weights, codes, keep)
    p[np.arange(4), :, label] -= 1
    errors = p @ weights["out"].T
    table, recur = language._back_through_time(weights["back"], codes[:, ::-1], keep["back"], errors[:, ::-1, 3:])
    for name, grad, at in [("back", recur, (1, 4)), ("back", recur, (2, 8)), ("in_back", table, (98, 2)), ("in_back", table, (99, 7))]:
        weights[name][at] += 1e-5
        up = loss()
        weights[name][at] -= 2e-5
        down = loss()
        weights[name][at] += 1e-5
        assert abs((up - down) / 2e-5 - grad[at]) < 1e-5


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    right = sum(r["lang"] == r["lang_pred"] for r in rows)
    assert len(rows) > 200 and right >= 0.97 * len(rows)


def test_odd_texts(spark):
    model = language.train(["the and of with", "der und die das"] * 9, ["en", "de"] * 9, steps=60)
    texts = [None, "", " \n", "123 456 !?", "the", "x" * 5000, "и", "the and", "der die das"]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score long")
    rows = language.identify(df, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in rows] == [True] * 4 + [False] * 5
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert [rows[4]["lang_pred"], rows[8]["lang_pred"]] == ["en", "de"]
    none = language.fit(df.withColumn("lang", df.text).where("false"))
    assert {r["lang_pred"] for r in language.identify(df, none).collect()} == {"und"}
    assert language.identify(df.where("false"), model).count() == 0


def test_a_large_batch_leaves_in_small_ones_with_all_rows():
    """13 MB of made-up text in one batch, with a null text."""
    model = language.train(["aaa aab"] * 20 + ["zzz zzy"] * 20, ["a"] * 20 + ["z"] * 20, steps=60)
    texts = ["aaa aab " * 16_000, "zzz zzy " * 16_000] * 51 + [None]
    batch = pa.record_batch([pa.array(range(103)), pa.array(texts, pa.string())], names=["doc_id", "text"])
    out = list(language.identify_batches([batch], model, 1, "found", "score"))
    assert max(x.nbytes for x in out) < 5 << 20
    rows = pa.Table.from_batches(out)
    assert rows.select(["doc_id", "text"]).equals(pa.Table.from_batches([batch]))
    assert rows["found"].to_pylist()[:102] == ["a", "z"] * 51
