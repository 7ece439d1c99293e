"""Benchmark passages in training texts, found with a positional inverted index.

The index has a posting (term, doc_id, pos) for each training word that may matter: the word occurs
in a benchmark item and stands in an unbroken run of such words as long as the shortest window that
holds it.  No other word can be part of an occurrence.  A window is looked up by its rarest term;
that term's positions, less its place in the item, say where the item would begin in the document.
The lists of the item's other terms, shifted in the same way, are then intersected with this start,
and unbroken runs of common places are the exact phrase matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored
from tickerflow.llm.words import ALPHANUMERIC, split_words, text_slices

WINDOW = 13
#: Benchmark words whose vocabulary is sent to all tasks at once (16 bytes each); more items go in further blocks.
BLOCK_WORDS = 2_000_000


def word_values(rows: DataFrame, key: str) -> DataFrame:
    """(key, n_words, terms): every word of each text as a number; a null text has none."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                terms = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(np.diff(words.first)), terms], names=[key, "n_words", "terms"])

    chosen = rows.select(key, F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(split, f"`{key}` {chosen.schema[key].dataType.simpleString()}, n_words long, terms array<long>")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: words, words inside any occurring benchmark window, and the items these belong to.

    ``docs`` needs ``doc_id`` (whole number) and ``text``, ``items`` needs ``item_id`` and ``text``;
    other columns are ignored.  A window is ``window`` consecutive words of an item, or all words of
    a shorter one.  Returns doc_id, n_words, n_hit and item_ids (distinct, sorted as strings) for each
    row of ``docs``; rows that repeat a doc_id share their hits.  Null and wordless texts are never
    hit, null and wordless items never match, and a null item_id is not listed.
    """
    wanted = stored(word_values(items, "item_id").where("n_words > 0").distinct().withColumn("item", F.xxhash64("terms")), "benchmark-words")
    total = wanted.agg(F.sum("n_words")).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    places, counts = None, None
    for block in range(blocks):
        own = wanted.where(F.pmod("item", F.lit(blocks)) == block).withColumn("need", F.least("n_words", F.lit(window)))
        index = stored(_index(docs, own), "benchmark-index")
        found = phrase_matches(index, own, window)
        places = found if places is None else places.unionByName(found)
        counts = index.select("doc_id", "n_words") if counts is None else counts
    places = stored(places, "benchmark-matches")
    hit = places.select("doc_id", F.explode(F.sequence("first", "last")).alias("pos")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    names = places.select("doc_id", "item").distinct().join(wanted.select("item", F.col("item_id").cast("string").alias("item_id")).distinct(), "item")
    listed = names.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    none = F.array().cast("array<string>")
    return counts.join(hit, "doc_id", "left").join(listed, "doc_id", "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"))


def _index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, postings) per row; the vocabulary of ``items`` is at most a block's words."""
    vocabulary = items.select(F.explode("terms").alias("term"), "need").groupBy("term").agg(F.min("need").alias("need")).collect()
    terms = np.array([r.term for r in vocabulary], np.int64).view(np.uint64)
    order = np.argsort(terms)
    needs = np.array([r.need for r in vocabulary], np.int64)[order]
    shared = docs.sparkSession.sparkContext.broadcast((terms[order], needs))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, needs = shared.value
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                kept = _in_runs(words.values, words.first, terms, needs)
                edges = np.searchsorted(kept, words.first)
                postings = pa.StructArray.from_arrays(
                    [pa.array(words.values[kept].view(np.int64)), pa.array((kept - np.repeat(words.first[:-1], np.diff(edges))).astype(np.int32))], names=["term", "pos"]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), postings)],
                    names=["doc_id", "n_words", "postings"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        post, "doc_id long, n_words long, postings array<struct<term: long, pos: int>>"
    )


def _in_runs(values: np.ndarray, first: np.ndarray, terms: np.ndarray, needs: np.ndarray) -> np.ndarray:
    """Places of the words that stand in a run of known words of the length that they need."""
    if not len(values) or not len(terms):
        return np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(terms, values), len(terms) - 1)
    known = np.flatnonzero(terms[at] == values)
    if not len(known):
        return known
    row = np.searchsorted(first, known, side="right")
    breaks = np.flatnonzero((np.diff(known) > 1) | (np.diff(row) > 0)) + 1
    sizes = np.diff(np.concatenate(([0], breaks, [len(known)])))
    return known[np.repeat(sizes, sizes) >= needs[at[known]]]


def phrase_matches(index: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item, doc_id, first, last): the document's words in each run that spells windows of an item."""
    postings = index.select("doc_id", F.explode("postings").alias("p")).select("doc_id", "p.term", "p.pos").distinct()
    places = items.select("item", "need", F.posexplode("terms").alias("place", "term")).distinct()
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    rarity = postings.groupBy("term").agg(F.count("*").alias("n"))
    # A term without postings makes its windows impossible; n = 0 then says so.
    counted = places.join(rarity, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = F.min(F.struct("n", "place", "term")).over(ahead)
    anchors = counted.select("item", "need", rarest.alias("a"), F.count("*").over(ahead).alias("size")).where("size = need AND a.n > 0").select("item", "a.place", "a.term").distinct()
    starts = anchors.join(postings, "term").select("item", "doc_id", (F.col("pos") - F.col("place")).alias("start")).distinct()
    shifted = starts.join(places, "item").withColumn("pos", F.col("start") + F.col("place"))
    common = shifted.join(postings, ["doc_id", "term", "pos"])
    in_order = Window.partitionBy("item", "doc_id", "start").orderBy("place")
    runs = common.withColumn("run", F.col("place") - F.row_number().over(in_order)).groupBy("item", "doc_id", "start", "run", "need")
    return runs.agg(F.min("pos").alias("first"), F.max("pos").alias("last")).where("last - first + 1 >= need").select("item", "doc_id", "first", "last")


def proximity_matches(docs: DataFrame, items: DataFrame, rarest: int = 3, within: int = 20) -> DataFrame:
    """(item_id, doc_id, pos): places where an item's rarest terms all stand within a few words, in any order.

    Rarity is a term's count over all of ``docs``.  Terms that no document has are left out; items with
    fewer other terms use all they have.
    """
    terms = word_values(items, "item_id").select("item_id", F.explode(F.array_distinct("terms")).alias("term")).distinct()
    postings = word_values(docs, "doc_id").select("doc_id", F.posexplode("terms").alias("pos", "term")).join(terms.select("term").distinct(), "term", "left_semi")
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    order = Window.partitionBy("item_id").orderBy("n", "term")
    chosen = terms.join(counts, "term").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rarest)
    chosen = chosen.select("item_id", "term", F.count("*").over(Window.partitionBy("item_id")).alias("wanted"))
    near = Window.partitionBy("item_id", "doc_id").orderBy("pos").rangeBetween(0, within - 1)
    both = chosen.join(postings, "term").withColumn("seen", F.size(F.collect_set("term").over(near)))
    return both.where("seen = wanted").select("item_id", "doc_id", "pos").distinct()


def is_contaminated(percent: int = 5) -> Column:
    """Whether hit words make up ``percent`` of a document's words or more."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
