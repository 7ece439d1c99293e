"""Corpus jobs over the landed text tables; each takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import byte_bpe, decontamination, licenses, line_dedup, line_labels, near_duplicates, phrases, sentence_pieces, toxicity, warc
from tickerflow.sources.stage import run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), width=3, similarity_percent=85)


def token_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and give digests of both directions."""
    ranks = byte_bpe.read_ranks(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    encoded = byte_bpe.encode(table(spark, data_dir, "documents"), ranks)
    listed = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return byte_bpe.decode(listed, ranks, keep=["n_tokens", "ids_sha256"]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.concat("head", F.col("text").cast("binary"), "tail"), 256).alias("decoded_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items; 5% or more of its words make it contaminated."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text; a quarter of the documents is held out from learning."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = toxicity.held_out(F.col("doc_id"))
    weights = toxicity.fit(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score(docs, weights)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, equal ones once, and list the records that are read back."""
    warc.register(spark)
    path = run_folder(spark, "archives")
    warc.with_revisits(table(spark, data_dir, "pages")).write.format("warc").mode("append").save(path)
    page = r"^urn:page:(.+)$"
    return spark.read.format("warc").load(path).select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.regexp_extract("refers_to", page, 1).cast("long").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every text, and whether enough of it is content to keep it."""
    docs = table(spark, data_dir, "documents")
    return line_labels.judge(docs, *line_labels.fit(docs, table(spark, data_dir, "labels")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices that each document holds."""
    found = licenses.find_licenses(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with passages of several lines that occur more than once left in one place only."""
    return line_dedup.remove_repeated_chunks(table(spark, data_dir, "documents").select("doc_id", "text"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most above chance."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every text with SentencePiece, decode the ids again, and give digests of both directions."""
    model = sentence_pieces.read_model(spark, model_path or os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE))
    encoded = sentence_pieces.encode(table(spark, data_dir, "documents"), model)
    listed = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return sentence_pieces.decode(listed, model, keep=["n_tokens", "ids_sha256"]).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
