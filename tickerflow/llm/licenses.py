"""License notices inside texts: MinHash bands over text windows, then exact containment.

Texts are cut into windows that overlap by half, one size for short templates and larger ones for
longer, so that each copy of a template lies within some window.  There are as many bands as it
takes for a copy with ``CONTAINED`` of the template's shingles to share a band's minimum with it,
but for a chance of ``MISS``.  Windows that do are compared with the template shingle by shingle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.words import ALPHANUMERIC, mix, shingles, split_words, text_slices

#: Notices, file headers and full texts by the license that they stand for, one to a line.
TEMPLATES_FILE = Path(__file__).with_name("license_templates.jsonl")
TEMPLATES = tuple((row["license"], row["text"]) for row in map(json.loads, TEMPLATES_FILE.read_text(encoding="utf-8").splitlines()))
WIDTH = 3
CONTAINED = 0.8
MISS = 1e-3

_FACTORS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_needed(template: int, window: int, contained: float = CONTAINED, miss: float = MISS) -> int:
    """Bands of one minimum each that find a template of so many shingles in a window."""
    common = math.ceil(contained * template)
    return math.ceil(math.log(miss) / math.log(1 - common / (window + template - common)))


class Templates:
    """The templates' shingles and minima, by the size of the window that looks for them."""

    def __init__(self, templates, contained: float):
        self.names, self.contained = [name for name, _ in templates], contained
        values, edges = shingles(split_words(pa.array([text for _, text in templates]), ALPHANUMERIC), WIDTH)
        self.sets = [values[a:b] for a, b in zip(edges[:-1], edges[1:])]
        if not all(map(len, self.sets)):
            raise ValueError("a template has no words")
        self.by_half: dict[int, list[int]] = {}
        for i, own in enumerate(self.sets):
            self.by_half.setdefault(1 << math.ceil(math.log2(len(own))), []).append(i)
        self.bands = {half: max(bands_needed(len(self.sets[i]), 2 * half, contained) for i in ts) for half, ts in self.by_half.items()}

    def find(self, words) -> Iterator[tuple[int, int, int, int, float]]:
        """(row, template, first word, word after, contained share) of each match, in order."""
        v, first = words.values, words.first
        n = len(v) - WIDTH + 1
        if n <= 0:
            return
        runs = np.full(n, WIDTH, np.uint64)
        for j in range(WIDTH):
            runs = mix(runs * np.uint64(3) + v[j : j + n])
        # Rows with a shingle of their own, and where these begin and end.
        rows = np.flatnonzero(np.diff(first) >= WIDTH)
        begins, ends = first[rows], first[rows + 1] - WIDTH + 1
        found = set()
        for half, templates in self.by_half.items():
            blocks = -(-(ends - begins) // half)
            row = np.repeat(np.arange(len(rows)), blocks)
            at = begins[row] + half * (np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
            stop = np.minimum(at + half, ends[row])
            # reduceat also sees the words between two rows; a minimum from there only adds a window to compare.
            near = {t: np.zeros(len(at), bool) for t in templates}
            for factor in _FACTORS[: self.bands[half]] if len(at) else ():
                low = np.minimum.reduceat(runs * factor, at)
                joined = np.minimum(low, np.concatenate((np.where(row[1:] == row[:-1], low[1:], low[:-1]), low[-1:])))
                for t in templates:
                    near[t] |= joined == (self.sets[t] * factor).min()
            for t in templates:
                for i in np.flatnonzero(near[t]):
                    end = stop[i + 1] if i + 1 < len(at) and row[i + 1] == row[i] else stop[i]
                    hits = np.flatnonzero(np.isin(runs[at[i] : end], self.sets[t]))
                    share = len(np.unique(runs[at[i] + hits])) / len(self.sets[t])
                    if share >= self.contained:
                        start = begins[row[i]]
                        found.add((int(rows[row[i]]), t, int(at[i] + hits[0] - start), int(at[i] + hits[-1] - start) + WIDTH, share))
        last = None
        for match in sorted(found):
            if last and match[:2] == last[:2] and match[2] < last[3]:
                last = (*last[:3], max(last[3], match[3]), max(last[4], match[4]))
                continue
            if last:
                yield last
            last = match
        if last:
            yield last


def best_matches(matches: list[tuple[int, int, int, int, float]]) -> list[tuple[int, int, int, int, float]]:
    """One row's matches without those of which nine tenths lie in a match with a larger share.

    The texts of a license's versions differ in a few words only, so that each is found in the others.
    """

    def beaten(m) -> bool:
        return m[4] < 1 and any(o[4] > m[4] and 10 * (min(o[3], m[3]) - max(o[2], m[2])) >= 9 * (m[3] - m[2]) for o in matches)

    return [m for m in matches if not beaten(m)]


def find_licenses(docs: DataFrame, templates=TEMPLATES, contained: float = CONTAINED) -> DataFrame:
    """(doc_id, notices) for each row of ``docs`` (doc_id, text): the license notices in its whole text.

    Each notice has its license, its first word's place, its number of words, and the share of the
    template's shingles found.  Overlapping finds of one template are one notice, and of templates that
    resemble each other the closest counts.  Words are runs of letters and digits with A-Z in lower
    case; a template needs three.  Null texts have no notices.
    """
    known = Templates(templates, contained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                rows: list[list[dict]] = [[] for _ in range(len(texts))]
                for row, matches in groupby(known.find(split_words(texts, ALPHANUMERIC)), key=lambda m: m[0]):
                    rows[row] = [{"license": known.names[t], "first_word": begin, "n_words": end - begin, "contained": share} for _, t, begin, end, share in best_matches(list(matches))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(rows, _NOTICES)], names=["doc_id", "notices"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, notices array<struct<license: string, first_word: long, n_words: long, contained: double>>"
    )


_NOTICES = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("contained", pa.float64())]))
