"""Phrases whose words stand together more often than apart, from an index of each shard.

A shard (some megabytes of text in one language) becomes a sequence of word ids with a zero
between pieces. An FM-index over it and one over its reverse give every phrase an interval in
both; reading the Burrows-Wheeler column of an interval yields all words that stand left or
right of the phrase, with their counts and intervals. Phrases up to the wanted length are so
enumerated level by level, extending to the left and to the right in turn. As no phrase is
longer than that, suffixes are sorted by that many words only.

Counts are summed over the shards with Spark; a shard gives one row per phrase, so frequent
phrases are no hot keys. Most phrases are rare everywhere, and a frequent one has frequent
parts only. Each length is therefore counted in a pass of its own, which extends no phrase
that was rare in the pass before. What was frequent is known to all tasks as a set of hashed
bits of fixed size: two phrases on one bit cost a few rows more, but lose none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import stored
from stationlake.llm.tokens import Words, mix, slices, text_bytes, word_hashes, word_texts, words_of

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = BREAKS.copy()
GAPS[[0x20, 0x09]] = True
SPACE_ONLY = np.zeros(256, bool)
SPACE_ONLY[0x20] = True

SHARD_BYTES = 8 << 20
HASHED_WORDS = 1 << 18  # words hashed at a time, which takes some 40 bytes for each byte of text


class FMIndex:
    """Burrows-Wheeler column of a sequence of ids, for phrases of up to ``depth`` ids."""

    def __init__(self, ids: np.ndarray, symbols: int, depth: int):
        n, bits = len(ids), int(symbols).bit_length()
        ahead = [np.concatenate([ids[i:], ids[:i]]) for i in range(depth)]
        if bits * depth < 64:
            key = ahead[0].copy()
            for part in ahead[1:]:
                key = key << bits | part
            order = np.argsort(key, kind="stable")
        else:
            order = np.lexsort(ahead[::-1])
        self.size, self.symbols = n, symbols
        self.column = ids[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=symbols))])
        self.places = np.sort(self.column * n + np.arange(n))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the column before a row."""
        return np.searchsorted(self.places, symbol * self.size + at) - self.first[symbol]

    def extend(self, low: np.ndarray, high: np.ndarray, low_other: np.ndarray) -> tuple[np.ndarray, ...]:
        """All one-word extensions of phrases with the intervals [low, high): number of the
        phrase, added word, and the new intervals here and in the index of the reverse."""
        size = high - low
        phrase = np.repeat(np.arange(len(low)), size)
        ends = np.cumsum(size)
        rows = np.repeat(low - ends + size, size) + np.arange(len(phrase))
        found, count = np.unique(phrase * self.symbols + self.column[rows], return_counts=True)
        phrase, word = found // self.symbols, found % self.symbols
        # in the other index, extensions of a phrase lie inside its interval, by added word
        before = np.cumsum(count) - count
        other = low_other[phrase] + before - (ends - size)[phrase]
        real = word > 0
        phrase, word, count, other = phrase[real], word[real], count[real], other[real]
        here = self.first[word] + self.rank(word, low[phrase])
        return phrase, word, here, here + count, other, other + count


def enumerate_phrases(ids: np.ndarray, symbols: int, depth: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``depth`` words as rows of ids, and their counts. Only those are extended
    that ``wanted`` says may lead to a phrase of use."""
    if depth == 1:
        return np.arange(1, symbols)[:, None], np.bincount(ids, minlength=symbols)[1:]
    ahead, back = FMIndex(ids, symbols, depth), FMIndex(ids[::-1], symbols, depth)
    words = np.arange(1, symbols)
    low, high = ahead.first[words], ahead.first[words + 1]
    phrases, low_back, high_back = words[:, None], low, high
    for length in range(2, depth + 1):
        if wanted:
            kept = wanted(phrases)
            phrases, low, high, low_back, high_back = (x[kept] for x in (phrases, low, high, low_back, high_back))
        if length % 2 == 0:
            of, word, low, high, low_back, high_back = ahead.extend(low, high, low_back)
            phrases = np.column_stack([word, phrases[of]])
        else:
            of, word, low_back, high_back, low, high = back.extend(low_back, high_back, low)
            phrases = np.column_stack([phrases[of], word])
    return phrases, high - low


def _lowered(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def _hashes(words: Words) -> np.ndarray:
    """``word_hashes`` in steps, as its working memory is many times the text."""
    out = np.empty(len(words.start), np.uint64)
    for i in range(0, len(out), HASHED_WORDS):
        start, end = words.start[i : i + HASHED_WORDS], words.end[i : i + HASHED_WORDS]
        out[i : i + HASHED_WORDS] = word_hashes(Words(words.data[start[0] : end[-1]], start - start[0], end - start[0], words.text))
    return out


class BitSet:
    """Phrases known by one hashed bit each, for every length so far."""

    def __init__(self, bits: int):
        self.bits, self.lengths = bits, {}

    def places(self, group: str | None, hashes: np.ndarray) -> np.ndarray:
        """The bit of each phrase, given the hashes of its words as a row."""
        total = np.full(len(hashes), xxhash.xxh64_intdigest(repr(group)), np.uint64)
        for column in hashes.T:
            total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
        return (total % np.uint64(self.bits)).astype(np.int64)

    def holds(self, group: str | None, hashes: np.ndarray) -> np.ndarray:
        at = self.places(group, hashes)
        return (self.lengths[hashes.shape[1]][at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    def learn(self, phrases: DataFrame, length: int) -> None:
        """Add phrases (group, phrase) of one length. Only the bits reach the driver."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                groups = batch.column(0)
                for value in groups.unique():
                    chosen = groups.is_null() if value.as_py() is None else pc.equal(groups, value)
                    found = words_of(*text_bytes(batch.column(1).filter(chosen)), SPACE_ONLY)
                    at = self.places(value.as_py(), word_hashes(found).reshape(-1, length))
                    yield pa.record_batch([pa.array(at + 1)], names=["at"])

        bits = phrases.select("group", "phrase").mapInArrow(run, "at long").groupBy(F.bitmap_bucket_number("at").alias("part"))
        known = np.zeros(self.bits // 8, np.uint8)
        for part in bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect():
            known[(part["part"] - 1) * 4096 :][:4096] = np.frombuffer(part["bits"], np.uint8)
        self.lengths[length] = known


def shard_phrases(texts: pa.Array, length: int, group: str | None = None, frequent: BitSet | None = None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(words, phrases, counts) of the phrases of one length in a shard, without those that
    have a part not in ``frequent``. With single words comes the empty phrase, counted once
    for every word."""
    data, offsets = text_bytes(texts)
    words = words_of(_lowered(data), offsets, GAPS)
    if not len(words.start):
        return
    hashes, sample, ids = np.unique(_hashes(words), return_index=True, return_inverse=True)
    piece = np.searchsorted(np.flatnonzero(BREAKS[data]), words.start)
    new = np.concatenate([[True], (np.diff(piece) > 0) | (np.diff(words.text) > 0)])
    laid = np.zeros(len(ids) + int(new.sum()), np.int64)
    laid[np.arange(len(ids)) + np.cumsum(new)] = ids + 1
    vocabulary = word_texts(words, sample)
    del data, words, piece, new, ids
    wanted = (lambda phrases: frequent.holds(group, hashes[phrases - 1])) if frequent else None
    phrases, counts = enumerate_phrases(laid, len(sample) + 1, length, wanted)
    if length == 1:
        yield 0, pa.array([""], pa.large_string()), np.array([np.count_nonzero(laid)])
    elif wanted:
        kept = wanted(phrases[:, 1:]) & wanted(phrases[:, :-1])
        phrases, counts = phrases[kept], counts[kept]
    for i in range(0, len(phrases), 1 << 16):
        columns = [vocabulary.take(pa.array(c - 1)) for c in phrases[i : i + (1 << 16)].T]
        yield length, pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string())), counts[i : i + (1 << 16)]


def count_phrases(docs: DataFrame, text: str = "text", group: str = "lang", max_words: int = 3, min_count: int = 10, bits: int = 1 << 26) -> DataFrame:
    """(group, words, phrase, n): the phrases of up to ``max_words`` words that occur at least
    ``min_count`` times in a group, overlaps counted, and for each group a row with ``words`` 0
    and the number of all its words.

    A-Z are lower-cased. Phrases do not reach over ``.,;:!?`` or a line end; their words are
    joined by one space. A null text is an empty one, a null group a group of its own. The
    documents are read once for every length. ``bits`` (a multiple of 32,768) is the size of
    the set of frequent phrases that each task keeps for a length.
    """
    rows = docs.select(F.col(group).cast("string").alias("group"), F.col(text).alias("text"))
    frequent, counts = BitSet(bits), None

    def counted(length: int) -> DataFrame:
        known = docs.sparkSession.sparkContext.broadcast(frequent if length > 1 else None)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                groups = batch.column(0)
                for value in groups.unique():
                    chosen = groups.is_null() if value.as_py() is None else pc.equal(groups, value)
                    texts = batch.column(1).filter(chosen)
                    for a, b in slices(text_bytes(texts)[1], SHARD_BYTES):
                        for words, phrases, n in shard_phrases(texts[a:b], length, value.as_py(), known.value):
                            yield pa.record_batch([pa.array([value.as_py()] * len(phrases), pa.string()), pa.array(np.full(len(phrases), words, np.int32)),
                                                   phrases.cast(pa.string()), pa.array(n, pa.int64())], names=["group", "words", "phrase", "n"])

        found = rows.mapInArrow(run, "group string, words int, phrase string, n long")
        # a shard's rows are distinct already: summing them before the shuffle would gain nothing
        total = found.repartition("group", "words", "phrase").groupBy("group", "words", "phrase").agg(F.sum("n").alias("n"))
        return total.where((F.col("words") == 0) | (F.col("n") >= min_count))

    for length in range(1, max_words + 1):
        new = stored(counted(length), f"phrases-{length}")
        if length < max_words:
            frequent.learn(new.where(F.col("words") == length), length)
        counts = new if counts is None else counts.unionByName(new)
    return counts.withColumnRenamed("group", group)


def collocations(docs: DataFrame, text: str = "text", group: str = "lang", max_words: int = 3, min_count: int = 10,
                 covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words in each group by how much more often
    their parts stand together than apart: group, rank, phrase, a, l, r, n, score.

    A phrase found ``a`` times is cut in two parts found ``l`` and ``r`` times; its score is
    1,000,000 a^2 / (l r), rounded down, at the cut where that is lowest (the first of several).
    A phrase is left out if a longer one that holds it has at least ``covered`` per cent of its
    occurrences. Equal scores are ranked by ``a``, then by phrase in byte order. ``n`` is the
    number of words in the group. Groups without such a phrase give no row.
    """
    counts = count_phrases(docs, text, group, max_words, min_count).withColumnRenamed(group, "in")
    same = lambda other: F.col("in").eqNullSafe(F.col(other))
    split = lambda a, b: F.array_join(F.slice("list", a, b), " ")
    phrases = counts.where("words >= 2").select("in", "words", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("list"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("in", "phrase", "a", "k", split(F.lit(1), F.col("k")).alias("left"), split(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    parts = counts.where("words >= 1")
    for side, count in (("left", "l"), ("right", "r")):
        known = parts.select(F.col("in").alias("its"), F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.join(known.withColumnRenamed(side, "part"), same("its") & (F.col(side) == F.col("part"))).drop("its", "part")
    exact = lambda c: F.col(c).cast("decimal(16,0)")
    cuts = cuts.withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a"))).withColumn("under", exact("l") * exact("r"))
    scored = cuts.withColumn("score", F.expr("over div under")).groupBy("in", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("words > 2").select("in", "a", F.explode(F.array(split(F.lit(1), F.col("words") - 1), split(F.lit(2), F.col("words") - 1))).alias("held"))
    inner = inner.groupBy(F.col("in").alias("its"), "held").agg(F.max("a").alias("longer"))
    free = scored.join(inner, same("its") & (F.col("phrase") == F.col("held")) & (F.col("longer") * 100 >= F.col("a") * covered), "left_anti")
    order = F.desc("cut.score"), F.desc("a"), F.asc("phrase")
    # the best of each part first, so that no task ranks a whole group
    part, best = Window.partitionBy("in", F.xxhash64("phrase") % 64).orderBy(*order), Window.partitionBy("in").orderBy(*order)
    free = free.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = counts.where("words = 0").select(F.col("in").alias("its"), F.col("n").alias("n"))
    return ranked.join(F.broadcast(sizes), same("its")).select(
        F.col("in").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
