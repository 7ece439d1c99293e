"""News-feed jobs: validation, quality report, scores and daily sentiment series."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.operators import news as ops
from tickerflow.operators import quality
from tickerflow.plans import inputs
from tickerflow.sources import tables
from tickerflow.sources.csv_files import read_csv
from tickerflow.sources.stage import run_folder, write_table


def clean_headlines_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write ``clean_headlines`` and ``quarantine`` (failing stories with a reason); return the clean table."""
    clean, quarantine = ops.clean_headlines(tables.headlines(spark, data_dir))
    path = os.path.join(out_dir, "clean_headlines")
    write_table(clean, path)
    write_table(quarantine, os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(path)


def clean_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_headlines_job(spark, data_dir, run_folder(spark, "clean_headlines"))


def headline_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.headline_quality_report(tables.headlines(spark, data_dir))


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.scored_headlines(spark, data_dir).select("headline_id", "score")


def macro_sentiment_job(
    spark: SparkSession, data_dir: str, out_path: str, start=ops.DEFAULT_START, end=ops.DEFAULT_END
) -> DataFrame:
    """Write the daily sentiment table at ``out_path`` and return it."""
    write_table(inputs.macro_sentiment(spark, data_dir, start, end), out_path)
    return spark.read.parquet(out_path)


def macro_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro_sentiment_job(spark, data_dir, os.path.join(run_folder(spark, "macro_sentiment"), "daily_sentiment"))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_sentiment(inputs.scored_headlines(spark, data_dir))


def approx_distinct_titles(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per news day: exact story count and a HyperLogLog estimate of distinct normalised titles.

    The estimate merges fixed-size sketches across tasks, so a day that
    carries a large share of the feed costs no more memory than any other.
    """
    clean = inputs.clean_headlines(spark, data_dir)
    per_day = clean.groupBy("date").agg(
        F.count(F.lit(1)).alias("headlines"),
        F.approx_count_distinct(ops.title_normal_form("title"), rsd).alias("estimate"),
    )
    return per_day.select(
        "date",
        F.col("headlines").cast("bigint"),
        F.least(F.col("estimate"), F.col("headlines")).cast("bigint").alias("distinct_titles"),
    )


def read_news_exports(spark: SparkSession, path: str) -> DataFrame:
    """headline_id, published and title of every row in the vendors' CSV exports at ``path``."""
    fields = [tables.HEADLINES[name] for name in ("headline_id", "published", "title")]
    return read_csv(spark, path, StructType(fields))


def sentiment_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outlet's mean score, stories and share of every news day."""
    first = tables.read_table(spark, data_dir, "headlines").groupBy("headline_id").agg(F.min_by("publisher", "received_at").alias("publisher"))
    return ops.sentiment_by_publisher(inputs.scored_headlines(spark, data_dir).join(first, "headline_id"))


def ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sentiment of every ticker from the stories tagged with it; returns the stored table."""
    path = os.path.join(run_folder(spark, "ticker_sentiment"), "ticker_sentiment")
    write_table(ops.ticker_sentiment(inputs.scored_headlines(spark, data_dir), tables.read_table(spark, data_dir, "story_tickers")), path)
    return spark.read.parquet(path)
