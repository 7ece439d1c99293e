"""The corpus pipeline: from raw documents to clean ones and their token ids.

Each stage takes (spark, docs, data_dir) and works on all rows that the stage before it kept.  All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import byte_bpe, decontamination, line_dedup, near_duplicates, toxicity
from tickerflow.llm.queries import table
from tickerflow.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for toxic."""
    held_out = toxicity.held_out(F.col("doc_id"))
    weights = toxicity.fit(docs.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    return toxicity.keep_harmless(docs, weights)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of several lines that other documents have too; drop texts of which nothing is left.

    Near copies of one text lose the same passages and no others, so that the next stage still finds them.
    Null texts, and rows with a null id, stay as they are.
    """
    groups = stored(near_duplicates.near_duplicates(docs).select("doc_id", "component_id"), "pipeline-groups")
    return line_dedup.remove_repeated_chunks(docs, drop_emptied=True, groups=groups)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which 5% or more repeats benchmark items."""
    found = decontamination.contamination(docs, table(spark, data_dir, "benchmark"))
    dropped = found.where(decontamination.is_contaminated()).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text that decode to the text again."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    return byte_bpe.encode(docs, ranks).select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again before the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
