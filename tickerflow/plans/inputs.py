"""Shared upstream plans: clean panel, scored headlines, daily sentiment, feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import bars as bars_ops
from tickerflow.operators import features as feature_ops
from tickerflow.operators import news as news_ops
from tickerflow.sources import tables


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars_ops.clean_panel(tables.price_bars(spark, data_dir))


def clean_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = news_ops.clean_headlines(tables.headlines(spark, data_dir))
    return clean


def scored_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_ops.score_headlines(
        clean_headlines(spark, data_dir),
        tables.sentiment_lexicon(spark, data_dir),
        tables.sentiment_modifiers(spark, data_dir),
    )


def macro_sentiment(spark: SparkSession, data_dir: str, start=news_ops.DEFAULT_START, end=news_ops.DEFAULT_END) -> DataFrame:
    return news_ops.macro_sentiment(scored_headlines(spark, data_dir), start, end)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_ops.feature_matrix(clean_panel(spark, data_dir), macro_sentiment(spark, data_dir))
