"""Language identification by a bidirectional gated recurrent network over bytes.

Two gated recurrent layers read the bytes of a word from both ends; at every byte a
softmax over both states gives the probability of each language, and a document's
probabilities are the mean over all its bytes. Words are read apart from their
neighbours (longer runs in pieces of ``MAX_BYTES``), so each distinct word of a batch runs
through the network once. The network is trained in numpy by backpropagation through
time, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.llm.tokens import Words, release_memory, slices, text_bytes, text_offsets, word_hashes, words_of

MAX_BYTES = 32
UNDETERMINED = "und"


class Model(NamedTuple):
    """Languages and weights: per direction an input table (256, 3h) and a recurrent
    matrix (h, 3h), gates in the order update, reset, candidate; then the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(table: np.ndarray, recur: np.ndarray, codes: np.ndarray, states: np.ndarray, keep: list | None = None) -> None:
    """Fill ``states`` (words, bytes, h) with those after each column of ``codes`` (words by bytes)."""
    n = recur.shape[0]
    h = np.zeros((len(codes), n), table.dtype)
    for t in range(codes.shape[1]):
        inputs, own = table[codes[:, t]], h @ recur
        gates = _sigmoid(inputs[:, : 2 * n] + own[:, : 2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(inputs[:, 2 * n :] + reset * own[:, 2 * n :])
        if keep is not None:
            keep.append((h, update, reset, new, own[:, 2 * n :]))
        h = new + update * (h - new)
        states[:, t] = h


def _probabilities(weights: dict[str, np.ndarray], codes: np.ndarray, keep: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities at every byte (words, bytes, languages), and the states."""
    kept = ([], []) if keep is not None else (None, None)
    n = weights["ahead"].shape[0]
    states = np.empty((*codes.shape, 2 * n), weights["out"].dtype)
    _read(weights["in_ahead"], weights["ahead"], codes, states[:, :, :n], kept[0])
    _read(weights["in_back"], weights["back"], codes[:, ::-1], states[:, ::-1, n:], kept[1])
    if keep is not None:
        keep["ahead"], keep["back"] = kept
    logits = states @ weights["out"] + weights["bias"]
    logits = np.exp(logits - logits.max(2, keepdims=True))
    return logits / logits.sum(2, keepdims=True), states


def _back_through_time(recur: np.ndarray, codes: np.ndarray, kept: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a direction's input table and recurrent matrix; ``errors`` are those of
    its states, in the order it read them."""
    n = recur.shape[0]
    d_recur, d_inputs, d_h = np.zeros_like(recur), [], 0
    for t in reversed(range(codes.shape[1])):
        before, update, reset, new, own = kept[t]
        d_h = d_h + errors[:, t]
        d_new = d_h * (1 - update) * (1 - new * new)
        d_update = d_h * (before - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        d_own = np.concatenate([d_update, d_reset, d_new * reset], 1)
        d_inputs.append(np.concatenate([d_update, d_reset, d_new], 1))
        d_recur += before.T @ d_own
        d_h = d_h * update + d_own @ recur.T
    flat, rows = codes[:, ::-1].T.ravel(), np.concatenate(d_inputs)
    order = np.argsort(flat, kind="stable")
    seen, first = np.unique(flat[order], return_index=True)
    d_table = np.zeros((256, 3 * n), recur.dtype)
    d_table[seen] = np.add.reduceat(rows[order], first)
    return d_table, d_recur


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words cut into runs of at most MAX_BYTES bytes."""
    words = words_of(data, offsets)
    parts = -(-(words.end - words.start) // MAX_BYTES)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(words.start, parts) + MAX_BYTES * part
    return Words(data, start, np.minimum(start + MAX_BYTES, np.repeat(words.end, parts)), np.repeat(words.text, parts))


def train(texts: list[str], languages: list[str], hidden: int = 16, steps: int = 500, batch: int = 768, seed: int = 3) -> Model:
    """Fit the network to texts and their languages. Reruns give the same model."""
    names = sorted(set(languages))
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    words = _pieces(data, offsets)
    label = np.array([names.index(x) for x in languages], np.int64)[words.text] if len(words.start) else np.zeros(0, np.int64)
    length, rng = words.end - words.start, np.random.default_rng(seed)
    by_length = {int(n): np.flatnonzero(length == n) for n in np.unique(length)}
    shapes = {"in_ahead": (256, 3 * hidden), "ahead": (hidden, 3 * hidden), "in_back": (256, 3 * hidden),
              "back": (hidden, 3 * hidden), "out": (2 * hidden, len(names)), "bias": (len(names),)}
    weights = {k: (rng.standard_normal(s) * 0.25 * (k != "bias")).astype(np.float32) for k, s in shapes.items()}
    if not by_length or len(names) < 2:
        return Model(names, weights)
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    odds = np.array([n * len(at) for n, at in by_length.items()], float)
    for step in range(1, steps + 1):
        n = int(rng.choice(list(by_length), p=odds / odds.sum()))
        at = rng.choice(by_length[n], batch)
        codes = data[words.start[at][:, None] + np.arange(n)]
        keep: dict = {}
        p, states = _probabilities(weights, codes, keep)
        p[np.arange(batch), :, label[at]] -= 1
        p = (p / (batch * n)).astype(np.float32)
        errors = p @ weights["out"].T
        grads = {"out": np.einsum("nth,ntk->hk", states, p, optimize=True), "bias": p.sum((0, 1))}
        grads["in_ahead"], grads["ahead"] = _back_through_time(weights["ahead"], codes, keep["ahead"], errors[:, :, :hidden])
        grads["in_back"], grads["back"] = _back_through_time(weights["back"], codes[:, ::-1], keep["back"], errors[:, ::-1, hidden:])
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return Model(names, weights)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id", per_language: int = 400, excerpt: int = 2000) -> Model:
    """Train on a bounded sample of ``labelled``: about ``per_language`` documents of each
    language, never more than twice that on average, and of each a run of ``excerpt``
    characters from a place its ``order`` column decides. Rows without text or language
    are left out."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(order).alias("h"))
    rows = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(min(1, per_language / n) * 1_000_000))])
    room = F.greatest(F.length("text") - excerpt, F.lit(0)) + 1
    taken = rows.where(F.pmod("h", F.lit(1_000_000)) < share[F.col("lang")]).orderBy("h").limit(2 * per_language * len(counts))
    taken = taken.select("lang", F.col("text").substr((F.pmod(F.shiftright("h", 20), room) + 1).cast("int"), F.lit(excerpt)).alias("part"))
    found = taken.collect()
    return train([r["part"] for r in found], [r["lang"] for r in found])


def _pool(model: Model, column: pa.Array) -> np.ndarray:
    """Mean language probabilities over all bytes of each text (texts, languages)."""
    data, offsets = text_bytes(column)
    hashes, found = [], []
    for a, b in slices(offsets, 1 << 19):
        words = _pieces(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        hashes.append(word_hashes(words))
        found.append((words.start + offsets[a], words.end - words.start, words.text + a))
    total = np.zeros((len(column), len(model.languages)))
    if not hashes:
        return total
    start, length, text = (np.concatenate(x) for x in zip(*found, strict=True))
    _, first, at = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    summed = np.zeros((len(first), len(model.languages)), np.float32)
    for n in np.unique(length[first]):
        rows = np.flatnonzero(length[first] == n)
        for k in range(0, len(rows), 4096):
            part = rows[k : k + 4096]
            codes = data[start[first[part]][:, None] + np.arange(n)]
            summed[part] = _probabilities(model.weights, codes)[0].sum(1)
    for k in range(len(model.languages)):
        total[:, k] = np.bincount(text, summed[at, k], len(column))
    return total / np.maximum(np.bincount(text, length, len(column)), 1)[:, None]


def identify_batches(batches: Iterable[pa.RecordBatch], model: Model, position: int, lang_pred: str, score: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, whose texts are the column at ``position``, with two more
    columns: the likeliest language and its mean probability, null without a model.

    Rows leave in batches of about 4 MB of text, so that neither side of the exchange
    holds a second copy of a large batch.
    """
    for batch in batches:
        for a, b in slices(text_offsets(batch.column(position)), 1 << 22):
            part = batch.slice(a, b - a)
            if model.languages:
                p = _pool(model, part.column(position))
                best = np.array(model.languages, object)[p.argmax(1)]
                found = pa.array(best, pa.string()), pa.array(p.max(1).clip(0, 1), pa.float64())
            else:
                found = pa.nulls(b - a, pa.string()), pa.nulls(b - a, pa.float64())
            yield pa.RecordBatch.from_arrays([*part.columns, *found], names=[*batch.schema.names, lang_pred, score])
            part = found = None
            release_memory()
        batch = None
        release_memory()


def identify(docs: DataFrame, model: Model, text: str = "text", lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the likeliest language of each whole text and its mean probability.

    A text that is null or has no letter gets ``und`` and score 0, as does every text if
    the model has learned no language. Columns of these two names are replaced; all
    others pass through.
    """
    docs = docs.drop(lang_pred, score)
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return identify_batches(batches, model, position, lang_pred, score)

    schema = T.StructType([*docs.schema.fields, T.StructField(lang_pred, T.StringType()), T.StructField(score, T.DoubleType())])
    found = docs.mapInArrow(run, schema)
    readable: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.col(lang_pred).isNotNull()
    return found.withColumns({lang_pred: F.when(readable, F.col(lang_pred)).otherwise(UNDETERMINED), score: F.when(readable, F.col(score)).otherwise(0.0)})
