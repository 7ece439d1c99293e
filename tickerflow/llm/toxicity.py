"""Toxicity classifier whose scores don't depend on which group of people a text mentions.

A logistic model over the words of a text and the beginnings of its words.  For each labelled
sentence with an identity term, the same sentence with another term of that kind is made up, and the
fit penalises the squared difference of the two scores.  So the model can't blame a group that toxic
texts often mention, and neutral mentions are not taken for toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.words import ALPHANUMERIC, mix, split_words, text_slices

#: Identity terms by kind; a term is swapped for each other one of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrant", "refugee", "foreigner", "native"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf"),
)
#: Most labelled texts that a model is fitted on; with more, those with the smallest hashes of their ids are taken.
LABELLED_TEXTS = 8_000
#: Features are hashed to so many weights (a power of two).
WEIGHTS = 1 << 20
#: Features that may get a weight.
SCREENED = 4096
#: Bytes of a word's beginning that make a feature each.
PREFIXES = (4, 5, 6)
THRESHOLD = 0.3


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, one text after another, and texts + 1 edges.

    ``wanted`` says for each feature number whether it is needed.
    """
    words = split_words(texts, ALPHANUMERIC)
    found = [words.values]
    size = words.ends - words.begins
    data = np.concatenate((words.data, np.zeros(max(PREFIXES), np.uint8)))
    start = np.zeros(len(size), np.uint64)
    for i in range(max(PREFIXES)):
        start = start * np.uint64(256) + np.where(size > i, data[words.begins + i], 0).astype(np.uint64)
        if i + 1 in PREFIXES:
            found.append(mix(start + np.uint64((i + 1) << 56)))
    rows = np.repeat(np.arange(words.rows), np.diff(words.first))
    keys = []
    for values in found:
        number = (values & np.uint64(WEIGHTS - 1)).astype(np.int64)
        kept = slice(None) if wanted is None else wanted[number]
        keys.append(rows[kept] * WEIGHTS + number[kept])
    unique = np.unique(np.concatenate(keys))
    return (unique % WEIGHTS).astype(np.int32), np.searchsorted(unique, np.arange(words.rows + 1) * WEIGHTS)


def swapped_sentences(text: str) -> Iterator[tuple[str, str]]:
    """Each sentence with an identity term, beside the same sentence with another term of its kind."""
    for sentence in re.split(r"(?<=[.!?])\s+|\n", text):
        for found in _TERM.finditer(sentence):
            kind = next(k for k in IDENTITY_TERMS if found[0].lower() in k)
            for other in kind:
                if other != found[0].lower():
                    yield sentence, sentence[: found.start()] + other + sentence[found.end() :]


_TERM = re.compile(r"\b(" + "|".join(t for kind in IDENTITY_TERMS for t in kind) + r")\b", re.IGNORECASE)


def fit_weights(texts: list[str], labels: np.ndarray, swap_penalty: float = 1.0, sparsity: float = 3e-4, steps: int = 150) -> np.ndarray:
    """Weights of all features, and the intercept last, by accelerated proximal gradient steps."""
    parts = [features(part) for _, part in text_slices(pa.array(texts, pa.string()))]
    index = np.concatenate([p[0] for p in parts])
    rows = np.repeat(np.arange(len(texts)), np.concatenate([np.diff(p[1]) for p in parts]))
    pairs = [pair for text in texts for pair in swapped_sentences(text)]
    sides = []
    for side in (0, 1):
        i, edges = features(pa.array([p[side] for p in pairs], pa.string()))
        sides.append((i, np.repeat(np.arange(len(pairs)), np.diff(edges))))
    # Only the features that differ most between the classes can get a weight.
    share = labels.mean()
    tilt = np.abs(np.bincount(index, (labels - share)[rows], minlength=WEIGHTS))
    used = np.sort(np.argsort(-tilt, kind="stable")[:SCREENED])
    place = np.full(WEIGHTS, len(used))  # the rest share a place whose weight stays 0
    place[used] = np.arange(len(used))
    kept = place[index] < len(used)
    index, rows = place[index[kept]], rows[kept]
    sides = [(place[i], r) for i, r in sides]
    count, n = len(used) + 1, len(texts)
    # Each feature has its own bound on the curvature, so rare ones take longer steps.
    step = 4.0 * np.sqrt(n / ((np.bincount(index, minlength=count) + 1.0) * (len(index) / n + 1)))
    weights, ahead, pace = np.zeros(count), np.zeros(count), 1.0
    bias = bias_ahead = np.log((share + 1e-6) / (1 - share + 1e-6))
    least = np.inf
    for _ in range(steps):
        found = np.bincount(rows, ahead[index], minlength=n) + bias_ahead
        change = [np.bincount(r, ahead[i], minlength=len(pairs)) for i, r in sides]
        loss = np.mean(np.logaddexp(0, found) - labels * found) + (swap_penalty * np.mean((change[0] - change[1]) ** 2) if pairs else 0)
        if not loss <= least + 0.01:
            # Too long a step: back to the best weights, with half of it.
            step, pace, ahead, bias_ahead = step / 2, 1.0, best[0], best[1]
            weights, bias = best
            continue
        if loss < least:
            least, best = loss, (ahead, bias_ahead)
        error = _chance(found) - labels
        slope = np.bincount(index, error[rows], minlength=count) / n
        if pairs:
            for sign, (i, r) in zip((1, -1), sides):
                slope += sign * 2 * swap_penalty / len(pairs) * np.bincount(i, (change[0] - change[1])[r], minlength=count)
        moved = ahead - step * slope
        before, weights = weights, np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        weights[-1] = 0.0
        bias_before, bias = bias, bias_ahead - 2.0 * error.mean()
        following = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = weights + (pace - 1) / following * (weights - before)
        bias_ahead = bias + (pace - 1) / following * (bias - bias_before)
        pace = following
    out = np.zeros(WEIGHTS + 1)
    out[used], out[-1] = weights[:-1], bias
    return out


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, labelled_texts: int = LABELLED_TEXTS) -> np.ndarray:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1), in one task.

    Rows without a label or an id are not used.  The task gets at most ``labelled_texts`` texts.
    Without labelled rows every score is 0.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_texts)
    sample = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def train(table: pa.Table) -> pa.Table:
        # In a fixed order, so that the same rows give the same weights.
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        weights = fit_weights(table["text"].to_pylist(), table["label"].to_numpy())
        number = np.flatnonzero(weights)
        return pa.table({"number": pa.array(number), "weight": pa.array(weights[number])})

    weights = np.zeros(WEIGHTS + 1)
    weights[-1] = -30.0
    for row in sample.groupBy().applyInArrow(train, "number long, weight double").collect():
        weights[row.number] = row.weight
    return weights


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    index, edges = features(texts, weights[:-1] != 0)
    return _chance(np.bincount(np.repeat(np.arange(len(texts)), np.diff(edges)), weights[index], minlength=len(texts)) + weights[-1])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for each row: how likely its whole text is toxic.  A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(_scores(texts, shared.value))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")


def keep_harmless(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(text)):
                yield batch.slice(at, len(texts)).filter(pa.array(_scores(texts, shared.value) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """One document in four, by its id: its label is never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
