import math
import re
from collections import Counter

from pyspark.sql import functions as F

from stationlake.llm import quality
from tests.llm.texts import SCHEMA, documents


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_measures_match_the_definition(spark):
    rows = documents(120) + [(5000, "a b c a b c d # $$ a", "en", None, 1, "", 1), (5001, "a a a", "en", None, 1, "", 1)]
    found = quality.text_measures(spark.createDataFrame(rows, SCHEMA)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in found} == {r[0]: plain_measures(r[1]) for r in rows}


def test_allowed_losses_follow_the_exact_binomial(spark):
    def most(n, risk, error):
        total, k = 0.0, -1
        for i in range(n + 1):
            total += math.comb(n, i) * risk**i * (1 - risk) ** (n - i)
            if total > error:
                return k
            k = i
        return k

    df = spark.createDataFrame([(n,) for n in (1, 20, 59, 300, 2000)], "n long")
    for risk, error in ((0.05, 0.05), (0.01, 0.001)):
        got = df.select("n", quality.allowed_losses(F.col("n"), risk, error).alias("k")).collect()
        assert all(r["k"] == most(r["n"], risk, error) for r in got)


def test_rules_reject_junk_but_spare_good_documents_of_each_stratum(spark):
    """Made-up texts: good ones with few symbols, junk full of them, in two strata of which
    one has too few labels for any cutoff."""
    prose = lambda i, extra: " ".join(f"word{i}x{k}" for k in range(60)) + extra
    rows = [(i, prose(i, "#" * (200 if i % 10 == 0 else i % 3)), "en" if i < 4000 else None) for i in range(4100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(4100)] + [(9999, 1)], "doc_id long, quality int")
    judged = {r["doc_id"]: r for r in quality.judge(docs, labels, risk=0.02).collect()}
    assert len(judged) == 4100
    good = [i for i in range(4000) if i % 10]
    assert sum(not judged[i]["kept"] for i in good) <= 0.02 * len(good)
    assert not any(judged[i]["kept"] for i in range(0, 4000, 10))
    assert all(judged[i]["kept"] for i in range(4000, 4100))
    unlabelled = quality.judge(docs, labels.where("false"))
    assert unlabelled.where("kept").count() == 4100
    assert quality.judge(docs.where("false"), labels).count() == 0


def test_five_hundred_good_labels_per_stratum_suffice_to_reject_junk(spark):
    """Made-up texts in four strata, a tenth of each full of symbols."""
    rows = [(i, " ".join(f"word{i}x{k}" for k in range(60)) + "#" * (200 if i % 10 == 0 else 0), "abcd"[i // 560]) for i in range(2240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(2240)], "doc_id long, quality int")
    judged = {r["doc_id"]: r for r in quality.judge(docs, labels).collect()}
    assert all(judged[i]["kept"] == (i % 10 != 0) for i in range(2240))
    assert "symbols" in judged[0]["failed_rules"]
