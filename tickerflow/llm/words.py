"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

``split_words`` works on the UTF-8 bytes of a slice of rows: A-Z is lower-cased, a byte table
says which bytes belong to words, and each word becomes one 64-bit value (a polynomial of its
bytes, then mixed).  Word values are equal in every process, so they can be joined and grouped.
Two different words share a value with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes outside \x09-\x0D and the blank: words between white space.
NOT_BLANK = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Everything but line breaks: the lines that aren't empty.
NOT_LINE_BREAK = np.arange(256) != 0x0A
#: Digits, a-z (after lower-casing) and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])

#: Text bytes handled at once; the numpy arrays made from them take about 40 times as much.
SLICE_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.cumprod(np.full(1 << 12, _BASE, dtype=np.uint64), dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of ``rows`` texts, in order: their values, and where each text's words begin."""

    values: np.ndarray  # uint64, one per word
    first: np.ndarray  # int64, rows + 1: words of row i are values[first[i]:first[i + 1]]
    begins: np.ndarray  # int64: byte at which each word begins in ``data``
    ends: np.ndarray  # int64: byte after each word
    data: np.ndarray  # uint8: the bytes of all rows, lower-cased if asked
    edges: np.ndarray  # int64, rows + 1: byte at which each row begins

    @property
    def rows(self) -> int:
        return len(self.first) - 1


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``limit`` bytes (a longer row stands alone)."""
    for begin, chunk in _chunks(texts):
        ends = np.frombuffer(chunk.buffers()[1], dtype=np.int64, count=len(chunk) + 1 + chunk.offset)[chunk.offset :]
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
            yield begin + at, chunk.slice(at, to - at)
            at = to


def _chunks(texts) -> Iterator[tuple[int, pa.Array]]:
    begin = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        yield begin, chunk.cast(pa.large_string())
        begin += len(chunk)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows one after another, and the rows + 1 edges; no row may be null."""
    texts = texts.cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset :]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[edges[0] : edges[-1]] if raw is not None else np.empty(0, np.uint8)
    return data, edges - edges[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_BLANK, lower: bool = True) -> Words:
    """Split each text into maximal runs of ``word_bytes``; a null text has no words.

    Without ``lower``, words that differ in case are different.
    """
    data, edges = text_bytes(texts.fill_null(""))
    data = _LOWER[data] if lower else data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    starts = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A word also begins and ends at the edge between two rows.
    cuts = edges[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]] if len(cuts) else cuts
    starts[cuts] = True
    stops[cuts] = True
    begins, ends = np.flatnonzero(starts), np.flatnonzero(stops)
    return Words(_values(data, begins, ends), np.searchsorted(begins, edges), begins, ends, data, edges)


def _values(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if not len(begins):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - begins
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else np.cumprod(np.full(longest, _BASE, dtype=np.uint64), dtype=np.uint64)
    total = np.zeros(len(begins) + 1, dtype=np.int64)
    np.cumsum(lengths, out=total[1:])
    within = np.arange(total[-1]) - np.repeat(total[:-1], lengths)
    letters = data[within + np.repeat(begins, lengths)].astype(np.uint64)
    letters += np.uint64(1)
    letters *= powers[within]
    sums = np.add.reduceat(letters, total[:-1])
    return mix(sums + lengths.astype(np.uint64))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` consecutive words of each row: values, and rows + 1 edges.

    A row with fewer words has its whole sequence as its one shingle; one without words has none.
    The values of a row are sorted.
    """
    v, first = words.values, words.first
    runs = _runs(v, width)
    short = {n: _runs(v, n) for n in range(1, width)}
    kept, sizes = [], np.zeros(words.rows, dtype=np.int64)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b == a:
            continue
        own = np.sort(runs[a : b - width + 1]) if b - a >= width else short[b - a][a : a + 1]
        if len(own) > 1:
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        kept.append(own)
        sizes[i] = len(own)
    edges = np.concatenate(([0], np.cumsum(sizes)))
    return (np.concatenate(kept) if kept else np.empty(0, np.uint64)), edges


def _runs(v: np.ndarray, width: int) -> np.ndarray:
    """One value for each run of ``width`` neighbours of ``v``."""
    n = len(v) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.full(n, width, dtype=np.uint64)
    for j in range(width):
        h = mix(h * np.uint64(3) + v[j : j + n])
    return h
