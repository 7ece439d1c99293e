"""Near duplicates by an inverted join over MinHash signature coordinates.

A document's signature has one minimum per hash function over its distinct word shingles.  Each
(coordinate, minimum) pair is a posting key.  Two sets with the wanted similarity agree in at least
``match_threshold`` coordinates (but for a chance of ``MISS``), so they also share a key among the
rarest ``coordinates - match_threshold + 1`` keys of each: only this prefix is posted, and frequent
keys are skipped.  Each posting has a hub, its member with the fewest keys of its own.  All members
of the postings with one hub form a group; pairs of a group that agree in enough coordinates are
confirmed on their full shingle sets.  Groups are compared in blocks of bounded size, pairs already
connected are skipped, and only a spanning set of links leaves a block.  So the rows stay in
proportion to the documents, also for a group of copies that holds a third of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.components import connected_components
from tickerflow.llm.storage import stored
from tickerflow.llm.words import mix, shingles, split_words, text_slices

COORDINATES = 64
#: Chance that a pair of exactly the wanted similarity agrees in too few coordinates.
MISS = 1e-5
#: Most documents, and about the most shingles, that are compared in one task at a time.
BLOCK_DOCS = 2048
BLOCK_SHINGLES = 1 << 21

#: The sieve that finds texts to read again has two to the power of this many slots.
SIEVE_BITS = 24

_rng = np.random.default_rng(20_011)
_FACTORS = _rng.integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _rng.integers(1, 2**63, COORDINATES, dtype=np.uint64)


def match_threshold(similarity_percent: int) -> int:
    """Fewest equal coordinates to expect of a pair with this similarity, up to a chance of ``MISS``."""
    p, below = similarity_percent / 100, 0.0
    for m in range(COORDINATES + 1):
        below += math.comb(COORDINATES, m) * p**m * (1 - p) ** (COORDINATES - m)
        if below > MISS:
            return max(1, m)
    return COORDINATES


def near_duplicates(
    docs: DataFrame, width: int = 5, similarity_percent: int = 80, block_docs: int = BLOCK_DOCS, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Group documents whose shingle sets have at least the wanted Jaccard similarity.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id that can be
    reached over links, its own included) and kept (doc_id = component_id).  Words are runs of
    non-blank characters, with A-Z in lower case.  A text with fewer than ``width`` words has its
    whole sequence as one shingle; a null or blank text has none and is linked with nothing.
    """
    signed = stored(_signatures(docs, width), "near-duplicate-signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
    classes = sets.agg(F.min("doc_id").alias("doc")).where("doc IS NOT NULL")
    distinct = sets.agg(F.min(F.struct("doc_id", "signature")).alias("least")).where("least.doc_id IS NOT NULL").select(F.col("least.doc_id").alias("doc"), "n_shingles", "least.signature")
    members = stored(_members(distinct, match_threshold(similarity_percent)), "near-duplicate-groups")
    links = _links(docs, members, width, similarity_percent, block_docs, block_shingles)
    found = connected_components(links)
    component = F.coalesce("component", "doc", "doc_id")
    return (
        signed.drop("signature")
        .join(classes, ["set_a", "set_b", "n_shingles"], "left")
        .join(found, F.col("doc") == F.col("node"), "left")
        .select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                values, edges = shingles(split_words(texts), width)
                size = np.diff(edges)
                full = np.flatnonzero(size)
                starts = edges[:-1][full]
                sums = np.zeros((2, len(texts)), dtype=np.uint64)
                keys = np.empty((len(full), COORDINATES), dtype=np.uint64)
                if len(full):
                    sums[0, full] = np.add.reduceat(mix(values), starts)
                    sums[1, full] = np.add.reduceat(mix(values ^ _SALTS[0]), starts)
                    keys = signature_keys(values, starts)
                offsets = np.concatenate(([0], np.cumsum((size > 0) * COORDINATES)))
                signature = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(size), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), signature],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "signature"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"
    )


def signature_keys(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A posting key for each set (a run of ``values`` from one start to the next) and coordinate."""
    keys = np.empty((len(starts), COORDINATES), dtype=np.uint64)
    for i in range(COORDINATES):
        keys[:, i] = np.minimum.reduceat(values * _FACTORS[i], starts)
    return mix(keys + _SALTS)


def _members(distinct: DataFrame, threshold: int) -> DataFrame:
    """(hub, doc, n_shingles): the documents that share a prefix posting, under the posting's hub."""
    postings = distinct.select("doc", "n_shingles", F.explode("signature").alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    by_doc = postings.join(shared, "key").groupBy("doc", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    # Keys that no other document has come first in the prefix, and need no posting.
    length = F.greatest(F.lit(0), F.size("keys") + F.lit(1 - threshold))
    prefix = stored(
        by_doc.select("doc", "n_shingles", F.size("keys").alias("common"), F.explode(F.slice("keys", F.lit(1), length)).alias("entry")).select("doc", "n_shingles", "common", "entry.key"),
        "near-duplicate-postings",
    )
    hubs = prefix.groupBy("key").agg(F.count("*").alias("n"), F.max(F.struct("common", (-F.col("doc")).alias("least"))).alias("hub")).where("n > 1")
    return prefix.join(hubs, "key").select((-F.col("hub.least")).alias("hub"), "doc", "n_shingles").distinct()


def _links(docs: DataFrame, members: DataFrame, width: int, similarity: int, block_docs: int, block_shingles: int) -> DataFrame:
    """Links (a, b) that connect all documents of a group that are similar, over full shingle sets."""
    size = members.groupBy("hub").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.greatest(F.col("n") / block_docs, F.col("total") / block_shingles)).cast("int")
    placed = members.join(size.select("hub", blocks.alias("blocks")), "hub")
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    # The hub goes to every block of its group.
    placed = placed.withColumn("block", F.explode(F.when(F.col("hub") == F.col("doc"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))
    sets = _full_sets(texts, _sieve(members), width).dropDuplicates(["doc"])
    split = members.join(size.where(blocks > 1), "hub", "left_semi").limit(1).count() > 0
    if split:
        sets = stored(sets, "near-duplicate-sets")
    threshold = match_threshold(similarity)
    inside = placed.join(sets, "doc").select("hub", "block", "blocks", "doc", F.lit(False).alias("asks"), "shingles")
    found = inside.groupBy("hub", "block").applyInArrow(_comparer(threshold, similarity), _FOUND)
    if not split:
        return found.where("doc <> root").select(F.col("doc").alias("a"), F.col("root").alias("b"))
    found = stored(found, "near-duplicate-links")
    # Documents that are not connected with their hub are compared with the group's other blocks.
    apart = found.where("blocks > 1 AND NOT with_hub").select("hub", "doc", F.col("block").alias("own"), "blocks")
    asked = apart.groupBy("hub").agg(F.ceil(F.count("*") / block_docs).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc", F.lit(1)), F.col("parts")).cast("int")
    asking = apart.join(asked, "hub").withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block <> own")
    others = placed.join(asked, "hub").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["hub", "part", "block", "blocks", "doc", "asks"]
    rows = asking.withColumn("asks", F.lit(True)).select(columns).unionByName(others.withColumn("asks", F.lit(False)).select(columns))
    across = rows.join(sets, "doc").select("hub", "block", "blocks", "doc", "asks", "shingles", "part").groupBy("hub", "part", "block").applyInArrow(_comparer(threshold, similarity), _FOUND)
    return found.unionByName(across).where("doc <> root").select(F.col("doc").alias("a"), F.col("root").alias("b"))


_FOUND = "hub long, block int, blocks int, doc long, root long, with_hub boolean"


def _slots(docs: np.ndarray) -> np.ndarray:
    return (mix(docs.view(np.uint64)) >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)


def _sieve(members: DataFrame) -> np.ndarray:
    """Which slots have a document of a group.  Its size is fixed: with more documents it only lets more pass."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_slots(batch.column(0).to_numpy())))], names=["slot"])

    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")
    sieve = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    for row in members.select("doc").mapInArrow(slots, "slot long").groupBy(F.expr("slot DIV 64").alias("word")).agg(bits).collect():
        sieve[row.word] = row.bits
    return np.unpackbits(sieve.view(np.uint8), bitorder="little").astype(bool)


def _full_sets(texts: DataFrame, sieve: np.ndarray, width: int) -> DataFrame:
    """Shingle sets of the documents that pass the sieve, so that other texts are not shuffled."""
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(sieve))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            passed = batch.filter(pa.array(sieve[_slots(batch.column(0).to_numpy())]))
            for at, part in text_slices(passed.column(1)):
                values, edges = shingles(split_words(part), width)
                cells = [values[a:b].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                yield pa.RecordBatch.from_arrays([passed.column(0).slice(at, len(part)), pa.array(cells, pa.binary())], names=["doc", "shingles"])

    return texts.where("doc IS NOT NULL").mapInArrow(sets, "doc long, shingles binary")


def _comparer(threshold: int, similarity: int):
    """Connects the documents of one block; with rows that ask, only these with the others."""

    def compare(table: pa.Table) -> pa.Table:
        docs = table["doc"].to_numpy()
        asks = table["asks"].to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table["shingles"].to_pylist()]
        roots = link_sets(docs, sets, asks, table["hub"][0].as_py(), threshold, similarity)
        hub = np.flatnonzero(docs == table["hub"][0].as_py())
        with_hub = roots == roots[hub[0]] if len(hub) else np.zeros(len(docs), bool)
        out = table.select(["hub", "block", "blocks", "doc"])
        return out.append_column("root", pa.array(roots)).append_column("with_hub", pa.array(with_hub))

    return compare


def link_sets(docs: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, hub: int, threshold: int, similarity: int) -> np.ndarray:
    """For each set, the smallest document connected with it by links among these sets."""
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    values = np.concatenate(sets)
    keys = signature_keys(values, starts)
    _, local = np.unique(values, return_inverse=True)
    present = np.zeros(len(values) + 1, dtype=np.int64)
    group = np.arange(len(docs))
    open_ = ~asks if asks.any() else np.ones(len(docs), bool)
    # The hub first: what it is linked with needs no comparison among itself.
    order = np.argsort(docs != hub, kind="stable")
    for i in order[asks[order]] if asks.any() else order:
        if not asks.any():
            open_[i] = False
        near = np.flatnonzero(open_ & (group != group[i]))
        near = near[(keys[near] == keys[i]).sum(axis=1) >= threshold]
        if not len(near):
            continue
        own = local[starts[i] : starts[i] + sizes[i]]
        present[own] = 1
        if len(near) > 50:
            both = np.add.reduceat(present[local], starts)[near]
        else:
            both = np.array([present[local[starts[j] : starts[j] + sizes[j]]].sum() for j in near])
        present[own] = 0
        linked = near[100 * both >= similarity * (sizes[i] + sizes[near] - both)]
        group[np.isin(group, group[linked])] = group[i]
    least = np.full(len(docs), np.iinfo(np.int64).max)
    np.minimum.at(least, group, docs)
    return least[group]
