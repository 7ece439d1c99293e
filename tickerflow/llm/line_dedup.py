"""Repeated passages of several lines, found by short chunks of lines and extended line by line.

A text is cut into lines at line breaks, and after sentences and their clauses.  Its chunks are the
shortest runs of several lines with enough characters.  Where a chunk begins and ends depends only on
its own lines, so a passage has the same chunks wherever it is pasted, and every passage has one.
Chunks that occur more than once by their hash are compared byte by byte with the copy that stays.
A match then grows in both directions as long as the lines beside both copies are equal.  Only Spark
expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.storage import discard, stored

#: Empty lines belong to the line before them.
LINE_END = r"(?<=\n|[.,;:!?] )(?!\n)"
#: Shorter passages are everyday phrases and stay.
LEAST_CHARACTERS = 60


def remove_repeated_chunks(docs: DataFrame, least_characters: int = LEAST_CHARACTERS, drop_emptied: bool = False, groups: DataFrame | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all rows and columns stay.

    ``docs`` needs ``doc_id`` and ``text``.  A passage has several lines, or is the one line of a text,
    and has ``least_characters`` or more, each line's end counted as one.  Each of its lines stays in the document with the smallest
    doc_id, at its first place in such a passage there.  White space at a passage's end doesn't count
    when passages are compared.  Null texts and rows with a null doc_id are returned as they are; rows
    that repeat a doc_id lose the same places.  A text that is repeated as a whole becomes empty, or
    its row goes with ``drop_emptied``.

    ``groups`` (doc_id, component_id) names groups of near copies.  Passages are then cut only if another
    group has them too, or the same document before, so that copies are still alike and can be found later.
    """
    known = docs.where("doc_id IS NOT NULL")
    texts = known.select(F.col("doc_id").alias("doc"), F.col("text").alias("body"))
    chunks = stored(_chunks(texts, least_characters), "line-chunks")
    # Read from a table of their own, so that Spark can split the join's tasks at a common passage.
    repeated = stored(chunks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "line-repeats")
    suspects = chunks.join(repeated, "hash").groupBy("doc").agg(F.collect_set(F.struct("start", "n", "before", "after")).alias("chunks"))
    owner = ["doc"]
    if groups is not None:
        groups = groups.groupBy(F.col("doc_id").alias("doc")).agg(F.min("component_id").alias("family"))
        suspects, owner = suspects.join(groups, "doc", "left").withColumn("family", F.coalesce("family", "doc")), ["family", "doc"]
    read = texts.join(suspects, "doc").select(*owner, F.inline(F.array(F.struct("chunks", F.split("body", LINE_END).alias("lines")))))
    # Texts are cut inside the array, as a row for each chunk would carry all lines of its text.
    read = stored(read.select(*owner, F.inline(F.transform("chunks", lambda chunk: _passage(F.col("lines"), chunk)))), "line-passages")
    discard(chunks)
    firsts = read.groupBy("hash", "passage").agg(F.count("*").alias("copies"), F.min(F.struct(*owner, "start", "before", "after")).alias("first"))
    # Where all copies of a hash have the same bytes, the hash stands for them, and texts need not move again.
    firsts = firsts.groupBy("hash").agg(F.count("*").alias("passages"), F.max("copies").alias("copies"), F.min("first").alias("first"))
    firsts = stored(firsts.where("passages = 1 AND copies > 1").select("hash", "first"), "line-firsts")
    again = (F.col("doc") != F.col("first.doc")) | (F.col("start") != F.col("first.start"))
    if groups is not None:
        again &= (F.col("family") != F.col("first.family")) | (F.col("doc") == F.col("first.doc"))
    before, after = _equal_lines("before"), _equal_lines("after")
    removed = read.drop("passage").join(firsts, "hash").where(again).groupBy("doc").agg(F.collect_set(_place(F.col("start") - before, F.col("n") + before + after)).alias("removed"))
    # The row is kept in one column, so that none of its names can clash.
    rows = known.select(F.struct(*known.columns).alias("row")).join(removed, F.col("row.doc_id") == F.col("doc"), "left")
    lines = F.when(F.col("removed").isNotNull(), F.split("row.text", LINE_END)).alias("lines")
    cut = rows.select("row", "removed", F.inline(F.array(F.struct(lines)))).withColumn("cut", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(_without(F.col("lines"), F.col("removed"))))
    if drop_emptied:
        cut = cut.where(F.col("removed").isNull() | (F.trim(F.col("cut"), F.lit(" \n")) != ""))
    return cut.select(*(F.col("cut").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)).unionByName(docs.where("doc_id IS NULL"))


def _chunks(texts: DataFrame, least_characters: int) -> DataFrame:
    """(doc, start, n, before, after, hash) for each chunk: its first line, its number of lines, and how many
    lines beside it no chunk begins or ends with, so that only this chunk can find them."""
    lines = F.transform(F.split("body", LINE_END), lambda line: F.rtrim(line, F.lit(" \n")))
    # inline() computes the arrays once; in a plain column they would be computed again for each line.
    once = texts.select("doc", F.inline(F.array(F.struct(lines.alias("lines")))))
    once = once.select("doc", F.inline(F.array(F.struct(F.transform("lines", lambda x: F.xxhash64(x)).alias("h"), F.transform("lines", lambda x: F.length(x) + 1).alias("s")))))
    once = once.select("doc", "h", F.inline(F.array(F.struct(_reach(F.col("s"), least_characters).alias("ahead")))))
    # A run that holds the one from the next line on is no shortest one.
    runs = F.transform("ahead", lambda n, i: F.when(n <= F.coalesce(F.get("ahead", i + 1), n), F.struct((i + 1).alias("start"), n.alias("n"))))
    once = once.select("doc", "h", F.inline(F.array(F.struct(F.array_compact(runs).alias("runs")))))
    end = lambda run: run.start + run.n
    found = F.transform(
        "runs",
        lambda run, k: F.struct(
            run.start.alias("start"),
            run.n.alias("n"),
            (run.start - F.when(k > 0, F.get("runs", k - 1).start).otherwise(0) - 1).alias("before"),
            (F.coalesce(end(F.get("runs", k + 1)) - 1, F.size("h") + 1) - end(run)).alias("after"),
        ),
    )
    found = once.select("doc", "h", F.inline(found))
    return found.select("doc", "start", "n", "before", "after", F.xxhash64(F.slice("h", F.col("start"), F.col("n"))).alias("hash"))


def _passage(lines: Column, chunk: Column) -> Column:
    """A chunk's text, and the lines before and after it, the nearest first; white space at the end doesn't count."""
    bare = lambda text: F.rtrim(text, F.lit(" \n"))
    end = chunk.start + chunk.n
    # The white space between two lines belongs to the later one here.
    blank = lambda line: F.substr(line, F.length(bare(line)) + 1)
    after = F.transform(F.slice(lines, end, chunk.after), lambda line, i: F.concat(blank(F.get(lines, end + i - 2)), bare(line)))
    passage = bare(F.array_join(F.slice(lines, chunk.start, chunk.n), ""))
    return F.struct(
        chunk.start.alias("start"),
        chunk.n.alias("n"),
        passage.alias("passage"),
        F.xxhash64(passage).alias("hash"),
        F.reverse(F.slice(lines, chunk.start - chunk.before, chunk.before)).alias("before"),
        after.alias("after"),
    )


def _equal_lines(side: str) -> Column:
    """How many lines on one side of a chunk equal those beside its first copy, from the chunk outwards."""
    differs = F.array_position(F.zip_with(side, f"first.{side}", lambda a, b: ~a.eqNullSafe(b)), True)
    return F.when(differs > 0, differs - 1).otherwise(F.size(side)).cast("int")


def _reach(sizes: Column, least_characters: int) -> Column:
    """For each line, the lines of the shortest run that begins there, or null if the text ends before.

    A text of one line is a run too, so that its copies are found.
    """

    def count(size: Column, i: Column) -> Column:
        # Every line counts as one character at least.
        rest = F.slice(sizes, i + 1, max(2, least_characters))
        step = lambda a, x: F.when((a.n >= 2) & (a.size >= least_characters), a).otherwise(F.struct((a.n + 1).alias("n"), (a.size + x).alias("size")))
        longer = F.aggregate(rest, F.struct(F.lit(0).alias("n"), F.lit(0).alias("size")), step, lambda a: F.when((a.n >= 2) & (a.size >= least_characters), a.n))
        found, total = F.when((F.size(sizes) == 1) & (size >= least_characters), 1), size
        # Most runs are found by these few sums, which are faster than the loop.
        for n in range(2, 8):
            total = total + F.get(sizes, i + n - 1)
            found = found.when(total >= least_characters, n)
        return found.otherwise(longer)

    return F.transform(sizes, count)


def _place(start: Column, lines: Column) -> Column:
    return F.shiftleft(start.cast("long"), 32) + lines


def _without(lines: Column, removed: Column) -> Column:
    """A text's lines outside the removed places, which are taken in order and may overlap."""
    start = F.array_append(F.transform(F.sort_array(removed), lambda p: F.shiftright(p, 32).cast("int")), F.size(lines) + 1)
    after = F.array_prepend(F.transform(F.sort_array(removed), lambda p: (F.shiftright(p, 32) + p.bitwiseAND(F.lit(0xFFFFFFFF))).cast("int")), F.lit(1))
    gaps = F.zip_with(after, start, lambda a, b: F.array_join(F.slice(lines, a, F.greatest(b - a, F.lit(0))), ""))
    return F.array_join(gaps, "")
