"""Declared schemas and readers for the landed input tables.

Every reader passes an explicit schema, so no job pays for schema inference
and a vendor adding a column cannot silently change a stage's output.  Only
the columns a job needs are selected, which Spark pushes into the Parquet
scan (``ReadSchema`` in the plan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

HEADLINES = T.StructType(
    [
        T.StructField("headline_id", T.LongType()),
        T.StructField("published", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

UNIVERSE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("valence", T.DoubleType())]
)

SENTIMENT_MODIFIERS = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("kind", T.StringType())]
)

CORPORATE_ACTIONS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

STORY_TICKERS = T.StructType(
    [T.StructField("headline_id", T.LongType()), T.StructField("ticker", T.StringType())]
)

SCHEMAS = {
    "corporate_actions": CORPORATE_ACTIONS,
    "story_tickers": STORY_TICKERS,
    "price_bars": PRICE_BARS,
    "headlines": HEADLINES,
    "universe": UNIVERSE,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "sentiment_modifiers": SENTIMENT_MODIFIERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder: ``<dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news feed, reduced to the four columns the pipeline uses."""
    return read_table(spark, data_dir, "headlines").select(
        "headline_id", "published", "title", "received_at"
    )


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "universe")


def sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def sentiment_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_modifiers")
