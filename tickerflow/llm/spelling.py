"""Spelling variants: words one edit apart, found by the one-edit neighbours of their reduced forms.

Letters are hashed to a few symbols, so a reduced word has few neighbours, which can all be listed.
Words one edit apart have reduced forms that are equal or one edit apart; what is found by joining
the listed neighbours with the reduced vocabulary is then verified on the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored

LETTERS = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))
#: Each letter's symbol is its code point modulo the number of symbols.
SYMBOLS = "01234567"
LEAST_CHARACTERS, LEAST_COUNT = 6, 5
#: How many times as often as a word its correct form must occur.
DOMINANCE = 5


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters A-Z, a-z and U+00C0 to U+00FF in every text, A-Z in lower case."""
    runs = F.split(lower_ascii(F.col("text").cast("string")), "[^a-z\\u00C0-\\u00FF]+")
    return docs.select("doc_id", F.explode(runs).alias("word")).where("word != ''")


def vocabulary(runs: DataFrame, least_characters: int = LEAST_CHARACTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for the words that are long and frequent enough."""
    counted = runs.where(F.length("word") >= least_characters).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_count)


def reduced(word: Column) -> Column:
    return F.translate(word, LETTERS, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS))


def neighbourhood(form: Column) -> Column:
    """The reduced form itself and all that are one edit away from it, each once."""
    symbols = F.array(*map(F.lit, SYMBOLS))
    at = lambda i: F.substr(form, i, F.lit(1))
    head = lambda i: F.substr(form, F.lit(1), i)  # the first i symbols
    tail = lambda i: F.substr(form, i + 1)  # all after the first i
    places = F.sequence(F.lit(1), F.length(form))
    # Of equal neighbours only the first is deleted, and none is inserted behind its like.
    deleted = F.transform(F.filter(places, lambda i: at(i) != F.when(i > 1, at(i - 1)).otherwise("")), lambda i: F.concat(head(i - 1), tail(i)))
    replaced = F.transform(places, lambda i: F.transform(F.array_remove(symbols, at(i)), lambda s: F.concat(head(i - 1), s, tail(i))))
    inserted = F.transform(places, lambda i: F.transform(F.array_remove(symbols, at(i)), lambda s: F.concat(head(i), s, tail(i))))
    before = F.transform(symbols, lambda s: F.concat(s, form))
    return F.concat(F.array(form), deleted, F.flatten(replaced), F.flatten(inserted), before)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two words one inserted, deleted or replaced character apart, in both orders.

    ``words`` has each word's reduced ``form`` as a stored column, since it goes into every neighbour.
    """
    listed = words.select("word", "n", F.explode(neighbourhood(F.col("form"))).alias("form"))
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "form")
    return listed.join(others, "form").where("word != other AND levenshtein(word, other, 1) = 1").drop("form")


def variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Each word with the form that it is a variant of.

    ``words`` holds each ``word`` once, made of the letters that ``letter_runs`` knows, and its count
    ``n``.  A word's form is the most frequent of the words one edit away, the first in code-point
    order for equal counts, if it is ``dominance`` times as frequent or more; else null.  Returns
    word, form, root (the last form when forms are followed; the word itself without one), n, n_near
    (words one edit away) and form_n.
    """
    words = stored(words.select("word", "n", reduced(F.col("word")).alias("form")), "spelling-words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.rank") >= dominance * F.col("n"), F.struct(F.col("best.other").alias("form"), (-F.col("best.rank")).alias("form_n")))
    near = stored(near.select("word", "n_near", form.alias("found")).select("word", "n_near", "found.*"), "spelling-forms")
    return (
        words.drop("form")
        .join(near, "word", "left")
        .join(_roots(near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def _roots(links: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends; each step leads to a more frequent word, so there are no rings.

    Every pass doubles the steps that a link spans, so a few passes reach the end of any chain.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("end"))
        moved = stored(links.join(further, "root", "left").select("word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")), "spelling-roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        links = moved.select("word", "root")
