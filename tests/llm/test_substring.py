import pytest

from stationlake.llm.substring import remove_repeated_passages
from tests.llm.texts import SCHEMA, documents


def brute_force(rows, window):
    """Words kept per document: every window is looked up among all earlier ones."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return out


@pytest.mark.parametrize(("window", "chunk"), [(20, 4 << 20), (20, 2000), (3, 5000)])
def test_removed_words_match_a_search_through_all_windows(spark, window, chunk):
    rows = documents()
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=window, chunk_bytes=chunk).collect()
    got = {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["removed"]), r["kept"]) for r in found}
    assert got == brute_force([r[:2] for r in rows], window)
    assert any(r["removed"] for r in found)


def test_intervals_are_maximal_and_an_empty_table_gives_no_rows(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, passage), (2, f"a b {passage} c")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in remove_repeated_passages(df).collect()}
    assert [tuple(s) for s in rows[2]["removed"]] == [(2, 32)]
    assert (rows[1]["removed"], rows[2]["kept"]) == ([], "a b c")
    assert remove_repeated_passages(df.where("false")).count() == 0
