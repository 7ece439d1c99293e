"""Phrases whose words stand together more often than chance: counted in burst tries, scored exactly.

Every task counts phrases in a shallow trie over word ids.  Its leaves are hash containers; one that
grows too large bursts into a node with smaller containers.  When a task's trie is full, whole
subtrees leave it as sorted runs, and Spark merges the runs of each prefix in one partition.

A phrase can only be frequent if both phrases in it that are one word shorter are.  Words are counted
first, then pairs of frequent words, then triples of frequent pairs, and so on.  What is frequent
reaches the tasks as a filter of fixed size, which may let a rare phrase through to be counted, but
never stops a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored
from tickerflow.llm.words import Words, mix, split_words, text_slices

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000

#: Bytes that end a piece of text: . , ; : ! ? and \x0A-\x0D.
PIECE_END = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
#: Bytes of words: all but these, the blank and the tab.
WORD_BYTES = ~PIECE_END & ~np.isin(np.arange(256), [0x20, 0x09])
#: Bits of the filter of frequent phrases; it takes 8 MB at any size of the input.
FILTER_BITS = 1 << 26
#: Phrases that one container, and one task's trie, may hold.
CONTAINER_PHRASES, TRIE_PHRASES = 1 << 14, 1 << 20
#: Bytes of a word id in a phrase.
ID = 8


class Node(dict):
    """From the next word's id to a deeper node or to a container: a dict from the ids after it to their count."""


class BurstTrie:
    """Counts of phrases; a phrase is the bytes of its word ids."""

    def __init__(self, container_phrases: int = CONTAINER_PHRASES):
        self._root, self._limit, self.size = Node(), container_phrases, 0

    def add(self, phrase: bytes, count: int) -> None:
        below, rest = self._root, phrase
        while type(below) is Node:
            node, head, rest = below, rest[:ID], rest[ID:]
            below = node.get(head)
        if below is None:
            below = node[head] = {}
        if rest in below:
            below[rest] += count
            return
        below[rest] = count
        self.size += 1
        if len(below) > self._limit and len(rest) > ID:
            node[head] = burst = Node()
            for ids, n in below.items():
                burst.setdefault(ids[:ID], {})[ids[ID:]] = n

    def spill(self, keep: int = 0) -> Iterator[tuple[bytes, int]]:
        """Take out whole subtrees, the largest first, until ``keep`` phrases are left; each is a sorted run."""
        sizes = {head: _size(below) for head, below in self._root.items()}
        for head in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                break
            self.size -= sizes[head]
            yield from sorted(_phrases(head, self._root.pop(head)))


def _size(below: dict) -> int:
    return sum(map(_size, below.values())) if type(below) is Node else len(below)


def _phrases(head: bytes, below: dict) -> Iterator[tuple[bytes, int]]:
    if type(below) is Node:
        for word, deeper in below.items():
            yield from _phrases(head + word, deeper)
    else:
        yield from ((head + rest, n) for rest, n in below.items())


def _places(ids: list) -> object:
    """Where a phrase stands in the filter; works on numpy arrays and on Spark columns.

    Ids are spread evenly, so their own bits will do.
    """
    if isinstance(ids[0], Column):
        mixed = reduce(lambda a, x: F.shiftrightunsigned(a, 9).bitwiseXOR(x), ids)
        return mixed.bitwiseAND(F.lit(FILTER_BITS - 1))
    return reduce(lambda a, x: (a >> np.uint64(9)) ^ x, ids) & np.uint64(FILTER_BITS - 1)


def frequent_filter(phrases: DataFrame, width: int) -> np.ndarray:
    """A bit for each place at which one of the ``phrases``, all of ``width`` words, stands."""
    place = _places([F.col("words")[i] for i in range(width)])
    cells = phrases.select(place.alias("place")).groupBy(F.expr("shiftright(place, 6)").alias("cell"))
    rows = cells.agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")).toArrow()
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[rows["cell"].to_numpy()] = rows["bits"].to_numpy()
    return found.view(np.uint64)


def _in_filter(found: np.ndarray, ids: list[np.ndarray]) -> np.ndarray:
    place = _places(ids)
    return (found[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _word_ids(words: Words, lang_ids: np.ndarray) -> np.ndarray:
    """One id for each word in its language."""
    return mix(words.values ^ np.repeat(lang_ids.view(np.uint64), np.diff(words.first)))


def _pieces(words: Words) -> np.ndarray:
    """A number for each word that tells its piece of its text from all others; it never falls."""
    row = np.repeat(np.arange(words.rows), np.diff(words.first))
    return np.cumsum(PIECE_END[words.data])[words.begins] + row


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, lang, word, n) for the distinct words of each slice of texts."""
    for batch in batches:
        for at, texts in text_slices(batch.column(2)):
            words = split_words(texts, WORD_BYTES)
            ids, first, n = np.unique(_word_ids(words, batch.column(1).slice(at, len(texts)).to_numpy()), return_index=True, return_counts=True)
            data = words.data.tobytes()
            found = [data[a:b] for a, b in zip(words.begins[first].tolist(), words.ends[first].tolist())]
            row = np.searchsorted(words.first, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids.view(np.int64)), batch.column(0).take(pa.array(at + row)), pa.array(found, pa.binary()).cast(pa.string()), pa.array(n)],
                names=["id", "lang", "word", "n"],
            )


def _phrase_runs(texts: DataFrame, width: int, found: np.ndarray, trie_phrases: int) -> DataFrame:
    """Sorted runs of (w1, w2, ..., n): phrases of ``width`` words whose shorter phrases are in the filter."""
    shared = texts.sparkSession.sparkContext.broadcast(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = BurstTrie()
        for batch in batches:
            for at, rows in text_slices(batch.column(2)):
                words = split_words(rows, WORD_BYTES)
                size = len(words.values) - width + 1
                if size <= 0:
                    continue
                ids, piece = _word_ids(words, batch.column(1).slice(at, len(rows)).to_numpy()), _pieces(words)
                known = _in_filter(shared.value, [ids[k : k + size + 1] for k in range(width - 1)])
                begins = np.flatnonzero(known[:-1] & known[1:] & (piece[:size] == piece[width - 1 :]))
                for phrase, n in _distinct(ids, begins, width):
                    trie.add(phrase, n)
                if trie.size > trie_phrases:
                    yield from _record_batches(trie.spill(keep=trie_phrases // 2), width)
        yield from _record_batches(trie.spill(), width)

    return texts.mapInArrow(run, ", ".join(f"w{i} long" for i in range(1, width + 1)) + ", n long")


def _distinct(ids: np.ndarray, begins: np.ndarray, width: int) -> Iterator[tuple[bytes, int]]:
    """The distinct phrases of ``width`` words at these places, and how often each occurs."""
    value = np.zeros(len(begins), np.uint64)
    for k in range(width):
        value = mix(value * np.uint64(3) + ids[begins + k])
    _, first, n = np.unique(value, return_index=True, return_counts=True)
    phrases = np.ascontiguousarray(ids[begins[first][:, None] + np.arange(width)])
    return zip(phrases.view(f"V{ID * width}").ravel().tolist(), n.tolist())


def _record_batches(run: Iterator[tuple[bytes, int]], width: int, rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    while part := list(islice(run, rows)):
        phrases, n = zip(*part)
        ids = np.frombuffer(b"".join(phrases), np.int64).reshape(-1, width)
        columns = [pa.array(np.ascontiguousarray(ids[:, i])) for i in range(width)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64())], names=[*(f"w{i + 1}" for i in range(width)), "n"])


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, top: int = TOP, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    ``docs`` needs ``text`` and ``lang``; a null language is ``und``, a null text is empty, and every
    row counts, repeated ones too.  Words are lower-cased (A-Z only) and lie between blanks, tabs,
    line breaks and the marks ``.,;:!?``; a phrase of two to five words reaches across neither marks
    nor line breaks.  With a its count, l and r the counts of the two parts of a cut, and n all words
    of the language, the phrase's score is the least floor(1000 * a * n / (l * r)) of its cuts, the
    shortest first part for equal ones.  A phrase that always stands in the same longer one is left
    out.  Returns lang, rank, phrase, a, l, r, n and score; equal scores rank by a, then by the
    phrase's bytes.  Words and phrases are told apart by 64-bit values.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.select("lang", F.xxhash64("lang").alias("lang_id"), "text")
    counted = texts.mapInArrow(_count_words, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))
    # Rare words are only needed in their language's total.
    often = F.col("n") >= least_count
    counted = stored(counted.groupBy(F.when(often, F.col("id")).alias("id"), "lang", F.when(often, F.col("word")).alias("word")).agg(F.sum("n").alias("n")), "phrase-words")
    words = counted.where("id IS NOT NULL").select(F.array("id").alias("words"), "n")
    by_width = [words]
    for width in range(2, LONGEST + 1):
        by_width.append(_frequent(texts, width, frequent_filter(by_width[-1], width - 1), least_count, trie_phrases))
    phrases = reduce(DataFrame.unionByName, by_width[1:])
    # Where a longer phrase always holds a shorter one, so does one that is longer by one word.
    size = F.size("words") - 1
    held = phrases.select(F.explode(F.array(F.slice("words", 1, size), F.slice("words", 2, size))).alias("words"), "n")
    scored = _scores(phrases.join(held, ["words", "n"], "left_anti"), words.unionByName(phrases), counted)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within each part of the table, so that no task ranks a whole language.
    near = scored.withColumn("part", F.spark_partition_id()).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = near.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _frequent(texts: DataFrame, width: int, found: np.ndarray, least_count: int, trie_phrases: int) -> DataFrame:
    """Merge the runs of each prefix in one partition, and keep what is frequent.

    A prefix is all but the last word, or the first two of a longer phrase; three bits of the next
    word split it, so that a common one spreads while rows with the same words still lie together.
    """
    words = [f"w{i}" for i in range(1, width + 1)]
    prefix = words[: min(width - 1, 2)]
    split = F.col(words[len(prefix)]).bitwiseAND(F.lit(7)).cast("int").alias("split")
    runs = _phrase_runs(texts, width, found, trie_phrases).select(*words, "n", split).repartition(*prefix, "split")
    merged = runs.groupBy(*words, "split").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    return stored(merged.select(F.array(*words).alias("words"), "n"), "phrase-counts")


def _scores(phrases: DataFrame, parts: DataFrame, counted: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for each of ``phrases``."""
    names = counted.where("id IS NOT NULL").select("id", "lang", "word").join(counted.groupBy("lang").agg(F.sum("n").alias("total")), "lang")
    spelt = phrases.select("words", F.col("n").alias("a"), F.posexplode("words").alias("at", "id")).join(names, "id")
    spelt = spelt.groupBy("words", "a", "lang", "total").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x.word), " ").alias("phrase"))
    cuts = spelt.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"head": F.slice("words", 1, F.col("k")), "tail": F.slice("words", F.col("k") + 1, LONGEST)})
    cuts = cuts.join(parts.select(F.col("words").alias("head"), F.col("n").alias("l")), "head").join(parts.select(F.col("words").alias("tail"), F.col("n").alias("r")), "tail")
    # Products may pass 64 bits.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(total as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
