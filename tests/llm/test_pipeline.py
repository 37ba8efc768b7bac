import os

import corpus_pipeline
from stationlake.llm.storage import stored
from tests.llm.texts import SCHEMA, documents


def test_stages_pass_on_what_they_keep(spark):
    docs = spark.createDataFrame([(*r[:2], "en" if r[0] % 2 else "de", *r[3:]) for r in documents(90)], SCHEMA).withColumnRenamed("id", "lang_pred")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        kept = docs.count()
        assert kept, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        if name in ("language ID", "line dedup", "SimHash near-dedup"):
            assert kept < before or name == "line dedup"
        before = kept
    assert docs.where("n_tokens * 4 != length(ids)").count() == 0


def test_all_stages_run_on_stored_and_on_empty_tables(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, folder).count() > 100
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    """Documents without an id keep their text; a repeated row stays once after deduplication."""
    text = "a line of text that is long enough to compare\nanother line of text, also long enough"
    rows = [(None, text), (None, None), (5, text), (5, text), (9, text.replace("compare", "compere")), (None, text)]
    docs = spark.createDataFrame([(*r, "en", "web", 0, "x", 1) for r in rows], SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    found = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)
    cut = found(stages["line dedup"](spark, docs, ""))
    assert cut == sorted([r for r in rows if r[0] != 9], key=str)
    assert found(stages["SimHash near-dedup"](spark, docs.where("doc_id is null or doc_id = 5"), "")) == sorted([rows[0], rows[1], rows[2], rows[5]], key=str)
    mixed = found(stages["mixing sources to target weights"](spark, docs, ""))
    assert {r[0] for r in mixed} == {None, 5, 9} and len(mixed) <= 2 * len(rows)
