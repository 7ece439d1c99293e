"""Chat conversations as training text, with Spark expressions only.

Each turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with a line break.
Neighbours with the same role form one such turn, with ``<|im_sep|>`` between their texts.
A control string inside a text or role would end the turn early, so every ``<|`` there becomes
``<|!``; taking that ``!`` away again gives the text back, whatever it was.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BETWEEN, END, GUARD = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|!"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit(GUARD))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(GUARD), F.lit("<|"))


def escape_role(role: Column) -> Column:
    """A role must also stay on its line."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n"), F.lit("\n")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted and loss_spans.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  Rows are taken by turn,
    then role and text; repeated rows are turns of their own.  Null roles and texts count as empty,
    null turns come first, and rows with a null conv_id form one conversation.  ``loss_spans`` has
    the first character (from 0) and the length of each assistant text in ``formatted``: what a
    model is trained to say.
    """
    blank = F.lit("")
    said = turns.select("conv_id", "turn", escape_role(F.coalesce("role", blank)).alias("role"), escape(F.coalesce("text", blank)).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = said.withColumn("n", F.row_number().over(order)).withColumn("opens", ~F.col("role").eqNullSafe(F.lag("role").over(order)))
    head = F.concat(F.when(F.col("n") > 1, END + "\n").otherwise(""), F.lit(START), "role", F.lit("\n"))
    placed = placed.withColumn("before", F.when(F.col("opens"), head).otherwise(BETWEEN))
    end = F.sum(F.length("before") + F.length("text")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    turn = F.struct("n", "before", "role", "text", (end - F.length("text")).cast("int").alias("start"))
    collected = placed.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    parts = F.transform("turns", lambda t: F.concat(t.before, t.text))
    spans = F.transform(F.filter("turns", lambda t: t.role == TRAINED_ROLE), lambda t: F.struct(t.start.alias("start"), F.length(t.text).alias("length")))
    return collected.select("conv_id", F.concat(F.array_join(parts, ""), F.lit(END + "\n")).alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped; merged ones come apart again."""
    blocks = F.split(F.substr(formatted, F.lit(len(START) + 1)), re.escape(START))

    def read(block: Column) -> Column:
        line = F.instr(block, "\n")
        role = unescape_role(F.substr(block, F.lit(1), line - 1))
        texts = F.split(F.substr(block, line + 1, F.length(block) - line - len(END) - 1), re.escape(BETWEEN))
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, read))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The characters under the loss mask, unescaped, with nothing between them."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and read turns and trained text back from the result as digests."""
    made = format_conversations(turns)
    read = made.select("conv_id", "formatted", F.inline(F.array(F.struct(read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
