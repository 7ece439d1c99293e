"""Quality verdict from line labels: a linear-chain conditional random field marks each line.

Each line is content or boilerplate.  The field weighs features of the line's characters, and how
often one label follows another; Viterbi decoding finds the best sequence for the whole text.  The
share of words on content lines decides whether a text is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.words import NOT_LINE_BREAK, Words, mix, split_words, text_slices

#: Most labelled texts that the field is fitted on; with more, those with the smallest hashes of their ids are taken.
LABELLED_TEXTS = 2_000
#: Least share of a text's words on content lines.
CONTENT_SHARE = 0.5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 5

_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_DIGIT = np.isin(np.arange(256), np.arange(0x30, 0x3A))
_MARK = np.isin(np.arange(256), list(b"!?{}[]()=+~_^\\/@;:\"'`"))
_FEATURES = 10


def _counts(hits: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(hits, dtype=np.int64)))
    return total[ends] - total[begins]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    twice[order] = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(keys) else False
    return twice, before


class TextLines:
    """The lines with a word of a slice of texts, and counts over the whole texts."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, lower=False)
        lines = split_words(texts, NOT_LINE_BREAK, lower=False)
        data, rows = words.data, np.arange(words.rows)
        owner = np.repeat(rows, np.diff(lines.first))
        n_words = np.searchsorted(words.begins, lines.ends) - np.searchsorted(words.begins, lines.begins)
        full = n_words > 0
        self.words = n_words[full]
        self.owner = owner[full]
        self.first = np.searchsorted(self.owner, np.arange(words.rows + 1))
        begins, ends = lines.begins[full], lines.ends[full]
        _, self.seen = _repeats(mix(lines.values[full] + mix(self.owner.astype(np.uint64))))
        characters = (data & 0xC0) != 0x80
        in_words = np.zeros(len(data) + 1, np.int64)
        np.add.at(in_words, words.begins, 1)
        np.add.at(in_words, words.ends, -1)
        in_words = np.cumsum(in_words)[:-1] > 0
        edges = words.edges
        self.n_words = np.diff(words.first)
        self.word_chars = _counts(characters & in_words, edges[:-1], edges[1:])
        self.n_symbols = _counts(SYMBOLS[data], edges[:-1], edges[1:])
        self.n_dup_lines = np.bincount(self.owner[self.seen], minlength=words.rows)
        self.n_repeat_words = _repeated_words(words)
        size = np.maximum(_counts(characters, begins, ends), 1)
        share = [np.minimum(8 * _counts(table[data], begins, ends) / size, 2) for table in (SYMBOLS, _UPPER, _DIGIT, _MARK)]
        last = data[np.maximum(ends - 1, 0)] if len(data) else np.empty(0, np.uint8)
        self.features = np.column_stack(
            [np.ones(len(size)), *share, np.log1p(self.words) / 5, size / self.words / 20, np.isin(last, list(b".!?")), self.seen, self.words < 3]
        ).astype(float)


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text inside a window of five words that the text has more than once."""
    v, n = words.values, len(words.values) - REPEAT_WINDOW + 1
    if n <= 0:
        return np.zeros(words.rows, np.int64)
    owner = np.repeat(np.arange(words.rows), np.diff(words.first))
    keys = mix(owner[:n].astype(np.uint64))
    for i in range(REPEAT_WINDOW):
        keys = mix(keys * np.uint64(3) + v[i : i + n])
    whole = np.flatnonzero(owner[:n] == owner[REPEAT_WINDOW - 1 :])
    at = whole[_repeats(keys[whole])[0]]
    cover = np.zeros(len(v) + 1, np.int64)
    cover[at] += 1
    cover[at + REPEAT_WINDOW] -= 1
    return np.bincount(owner[np.cumsum(cover)[:-1] > 0], minlength=words.rows)


def _steps(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the 1st, 2nd, ... line: the texts that have one, longest first, and where these lines are."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    active = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), side="left")
    for i, n in enumerate(active):
        yield order[:n], first[:-1][order[:n]] + i


def viterbi(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best label (0 or 1) of every line; ``scores`` has a column for each label."""
    best, came = np.zeros((len(first) - 1, 2)), np.zeros((len(scores), 2), np.int8)
    steps = list(_steps(first))
    for i, (text, line) in enumerate(steps):
        if i:
            ways = best[text][:, :, None] + moves
            came[line] = ways.argmax(axis=1)
            best[text] = ways.max(axis=1)
        best[text] += scores[line]
    labels = np.zeros(len(scores), np.int8)
    now = best.argmax(axis=1)
    for text, line in reversed(steps):
        # A text's last line takes its best end; earlier ones follow the way back.
        labels[line] = now[text]
        now[text] = came[line, now[text]]
    return labels


def fit_field(features: np.ndarray, labels: np.ndarray, first: np.ndarray, steps: int = 300, shrink: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Line weights (features, 2) and moves (2, 2) by gradient steps on the labels' log-likelihood."""
    weights, moves = np.zeros((features.shape[1], 2)), np.zeros((2, 2))
    wanted = np.eye(2)[labels]
    order = list(_steps(first))
    follows = np.ones(len(labels), bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[:-1][follows[1:]], labels[1:][follows[1:]]), 1)
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        scores = features @ weights
        ahead, back = np.zeros((len(labels), 2)), np.zeros((len(labels), 2))
        for i, (text, line) in enumerate(order):
            ahead[line] = scores[line] + (np.logaddexp(*np.moveaxis(ahead[line - 1][:, :, None] + moves, 1, 0)) if i else 0)
        for i in range(len(order) - 2, -1, -1):
            line = order[i + 1][1] - 1
            back[line] = np.logaddexp(*np.moveaxis((scores[line + 1] + back[line + 1])[:, None, :] + moves, 2, 0))
        both = ahead + back
        total = np.logaddexp(both[:, 0], both[:, 1])
        after = np.flatnonzero(follows)
        joint = np.exp(ahead[after - 1][:, :, None] + moves + (scores + back)[after][:, None, :] - total[after][:, None, None]).sum(axis=0)
        slopes = (features.T @ (wanted - np.exp(both - total[:, None])) / len(labels) - shrink * weights, (pairs - joint) / len(labels) - shrink * moves)
        for s, value, slope in zip(speed, (weights, moves), slopes):
            s *= 0.9
            s += slope
            value += s
    return weights, moves


def fit(docs: DataFrame, labels: DataFrame, labelled_texts: int = LABELLED_TEXTS) -> tuple[np.ndarray, np.ndarray]:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1), in one task.

    The lines of a text of low quality count as boilerplate, those of a good one as content unless
    they repeat an earlier line.  Without labelled texts, every line is taken for content.
    """
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("long").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_texts)
    sample = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        lines = TextLines(table["text"].combine_chunks())
        good = (table["label"].to_numpy()[lines.owner] == 1) & ~lines.seen
        weights, moves = fit_field(lines.features, good.astype(int), lines.first)
        return pa.table({"weights": [weights.ravel().tolist()], "moves": [moves.ravel().tolist()]})

    found = sample.groupBy().applyInArrow(train, "weights array<double>, moves array<double>").collect()
    if not found:
        return np.outer(np.eye(_FEATURES)[0], [0.0, 1.0]), np.zeros((2, 2))
    return np.array(found[0].weights).reshape(-1, 2), np.array(found[0].moves).reshape(2, 2)


def judge(docs: DataFrame, weights: np.ndarray, moves: np.ndarray, content_share: float = CONTENT_SHARE) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (doc_id, text); null texts count as empty.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines (with a
    word), content_lines, base_failed (too few words, or too many repeated ones) and kept.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                lines = TextLines(texts)
                content = viterbi(lines.features @ weights, moves, lines.first) == 1
                own = np.bincount(lines.owner, lines.words * content, minlength=len(texts))
                failed = (lines.n_words < 10) | (100 * lines.n_repeat_words > 20 * lines.n_words)
                counts = [pa.array(getattr(lines, name).astype(np.int64)) for name in names]
                counts += [pa.array(np.bincount(lines.owner[c], minlength=len(texts))) for c in (slice(None), content)]
                kept = ~failed & (own >= content_share * lines.n_words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *counts, pa.array(failed), pa.array(kept)], names=["doc_id", *names, "n_lines", "content_lines", "base_failed", "kept"])

    columns = ", ".join(f"{n} long" for n in ["doc_id", *names, "n_lines", "content_lines"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, columns + ", base_failed boolean, kept boolean")
