"""Phrase counts and collocations against plain Python."""

import re
from collections import Counter

import numpy as np
import pytest

from stationlake.llm.phrases import collocations, count_phrases, enumerate_phrases
from tests.llm.texts import SCHEMA, documents


def plain_counts(rows, most):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, most + 1):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    return counts, sizes


def plain_collocations(rows, most, least, covered, top):
    counts, sizes = plain_counts(rows, most)
    phrases = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    hidden = {(lang, words[i:j]) for (lang, words), a in phrases.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
              if j - i < len(words) and 100 * a >= covered * phrases[lang, words[i:j]]}
    out = []
    for lang in sizes:
        scored = []
        for (of, words), a in phrases.items():
            if of == lang and (of, words) not in hidden:
                cuts = [(10**6 * a * a // (counts[of, words[:k]] * counts[of, words[k:]]), k) for k in range(1, len(words))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(words).encode(), counts[of, words[:k]], counts[of, words[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def texts():
    rows = [(t, ["en", "de", None][i % 3]) for i, (_, t, *_) in enumerate(documents(150))]
    return rows + [("New York, new york\x0bNEW  York\tis. new york city; ÄB new york city", "en")] * 7 + [("no no no no no no", "x")] * 3


@pytest.mark.parametrize("most", [2, 3, 4])
def test_phrases_and_scores(spark, most):
    rows = texts()
    docs = spark.createDataFrame([(t, g, "x", 1) for t, g in rows], "text string, lang string, phrase string, n int")
    counts, sizes = plain_counts(rows, most)
    found = {(r["lang"], tuple(r["phrase"].split(" ")) if r["words"] else ()): r["n"] for r in count_phrases(docs, max_words=most, min_count=3).collect()}
    crowded = count_phrases(docs, max_words=most, min_count=3, bits=1 << 15).count()
    assert crowded == len(found)
    assert found == {k: n for k, n in counts.items() if n >= 3} | {(g, ()): n for g, n in sizes.items()}
    got = collocations(docs, max_words=most, min_count=3, top=40).collect()
    assert sorted(map(tuple, got), key=str) == plain_collocations(rows, most, 3, 50, 40)


def test_long_phrases_of_many_words():
    """Ids too large to sort as one number."""
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 4, 400) * 20_000
    want = Counter(tuple(ids[i : i + 5]) for i in range(396) if all(ids[i : i + 5]))
    phrases, counts = enumerate_phrases(ids, 60_001, 5)
    assert {tuple(p): n for p, n in zip(phrases, counts, strict=True)} == want


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, "", 0, "", 0)], SCHEMA)).count() == 0
