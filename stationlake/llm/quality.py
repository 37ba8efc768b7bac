"""Quality rules with risk-controlled cutoffs, in DataFrame functions only.

Each rule scores a document (higher is worse) on a grid of a hundred steps. The scales are
fixed beforehand, so the highest of the rule scores is one score with one cutoff per stratum.
Labelled documents decide on the strictest cutoff that still keeps good documents: going from
lenient to strict, a cutoff passes while the exact binomial test rejects "it loses at least
``risk`` of the good ones". Testing in that fixed order needs no correction; the error budget
is divided over the strata (Bonferroni). With confidence ``1 - error`` every stratum loses
less than ``risk`` of its good documents. A stratum with fewer than
``log(error / strata) / log(1 - risk)`` good labels gets no cutoff and keeps all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words inside three-word windows found more than once in the text).

    A null text counts as empty. Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    visible = lambda x: F.length(F.translate(x, SPACES, ""))
    lines = F.filter(F.split(body, "\n"), lambda x: visible(x) > 0)
    docs = docs.withColumns({"__words": F.regexp_extract_all(body, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), "__lines": lines})
    n = F.size("__words")
    windows = F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get("__words", i + k) for k in range(WINDOW)]))
    docs = docs.withColumns({
        "n_words": n.cast("long"),
        "word_chars": visible(body).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.when(n > WINDOW, windows),
    }).drop("__words", "__lines")
    # Only texts with a repeated window pay for sorting: equal windows then stand together.
    placed = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("__sorted", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), placed)).drop("__windows")
    same = lambda x, k: F.coalesce(F.get("__sorted", k)["h"] == x["h"], F.lit(False))
    repeated = F.filter("__sorted", lambda x, k: same(x, k - 1) | same(x, k + 1))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    covered = F.aggregate(starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
                          lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n")), lambda s: s["n"])
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("__sorted")


def rule_scores() -> dict[str, Column]:
    """Score of each rule from a text's measures, 0 (good) to 100."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    scores = {
        "symbols": 4 * share("n_symbols", "word_chars"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": 10 * share("n_dup_lines", "n_words"),
        "long_words": share("word_chars", "n_words") / 40,
    }
    return {k: F.least(F.ceil(100 * x), F.lit(100)).cast("int") for k, x in scores.items()}


def allowed_losses(n: Column, risk: float, error: float | Column) -> Column:
    """The most good documents of ``n`` a cutoff may lose: the largest k with
    P(Binomial(n, risk) <= k) <= error, or -1."""
    start = F.struct((n * math.log1p(-risk)).alias("log"), F.lit(0.0).alias("p"), F.lit(-1).cast("long").alias("k"))

    def step(s: Column, i: Column) -> Column:
        p = s["p"] + F.exp(s["log"])
        up = F.log((n - i) / (i + 1)) + math.log(risk / (1 - risk))
        return F.struct((s["log"] + F.coalesce(up, F.lit(-1e9))).alias("log"), p.alias("p"), F.when(p <= error, i).otherwise(s["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * risk)), start, step, lambda s: s["k"])


def select_cutoffs(labelled: DataFrame, stratum: str, good: str, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """``stratum``, ``cutoff``: documents with a rule score above the cutoff may be rejected.

    ``labelled`` holds the measures of labelled documents and a boolean ``good`` (null: not
    used). Strata without a safe cutoff have no row.
    """
    scored = labelled.where(F.col(good)).select(F.col(stratum).alias("stratum"), F.greatest(*rule_scores().values()).alias("score"))
    steps = scored.groupBy("stratum", "score").agg(F.count("*").alias("n"))
    group = Window.partitionBy("stratum")
    steps = steps.select("stratum", "score", F.sum("n").over(group).alias("n"),
                         (F.sum("n").over(group.orderBy(F.desc("score"))) - F.col("n")).alias("lost"))
    totals = steps.groupBy("stratum").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("score", "lost"))).alias("steps"))
    tests = F.count("*").over(Window.partitionBy(F.lit(0)))  # at most one row per stratum
    totals = totals.withColumn("error", error / tests).withColumn("allowed", allowed_losses(F.col("n"), risk, F.col("error")))
    safe = F.filter("steps", lambda s: s["lost"] <= F.col("allowed"))
    return totals.select(F.col("stratum").alias(stratum), F.get(safe, F.lit(0))["score"].alias("cutoff")).where("cutoff is not null")


def judge(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang",
          quality: str = "quality", risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """One row per document: ``id``, the measures of ``text_measures``, ``base_failed``
    (under 50 words, or over half of the words repeated), ``failed_rules`` and ``kept``.

    ``labels`` has ``id`` and ``quality`` (1: good) for some documents; without labels only
    the base rule rejects. A null stratum is one of its own. Other columns are ignored.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(stratum).alias("stratum"), F.col(text).alias("text"))
    measured = stored(text_measures(rows).drop("text"), "measures")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", base_failed)
    good = labels.select(F.col(id).alias("of"), (F.col(quality) == 1).alias("good"))
    labelled = measured.where("not base_failed").join(good, F.col("id") == F.col("of"))
    cutoffs = select_cutoffs(labelled, "stratum", "good", risk, error).withColumnRenamed("stratum", "in")
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("in")), "left")
    failed = F.array_compact(F.array(*[F.when(x > F.col("cutoff"), F.lit(k)) for k, x in rule_scores().items()]))
    judged = judged.withColumn("failed_rules", failed)
    return judged.select(F.col("id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "failed_rules", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"))
