"""Single-indicator jobs over the clean panel: one row per clean-panel row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import cross_section as xs
from tickerflow.operators import indicators as ind
from tickerflow.plans import inputs


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.clean_panel(spark, data_dir)


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).transform(ind.with_log_return).select("ticker", "date", "log_return")


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _panel(spark, data_dir).transform(ind.with_log_return).transform(ind.with_forward_return)
    return p.select("ticker", "date", "target_fwd_return")


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _panel(spark, data_dir).transform(ind.with_log_return).transform(ind.with_lagged_returns)
    return p.select("ticker", "date", "return_lag1", "return_lag2", "return_lag3")


def price_to_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).transform(ind.with_price_to_sma).select("ticker", "date", "sma_20", "price_to_sma_20")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _panel(spark, data_dir).transform(ind.with_log_return).transform(ind.with_volatility)
    return p.select("ticker", "date", "volatility_14d")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).transform(ind.with_rsi).select("ticker", "date", "rsi_14")


def obv_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).transform(ind.with_obv_signal).select("ticker", "date", "obv", "obv_signal")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _panel(spark, data_dir).select("ticker", "date", "close").transform(ind.with_macd)
    return p.select("ticker", "date", "ema_12", "ema_26")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _panel(spark, data_dir).select("ticker", "date", "close").transform(ind.with_macd)
    return p.select("ticker", "date", "macd_line", "macd_signal", "macd_histogram")


def bollinger_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).transform(ind.with_bollinger_width).select("ticker", "date", "bb_width")


def rank_target(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _panel(spark, data_dir).transform(ind.with_log_return).transform(ind.with_forward_return)
    return xs.with_rank_target(p, split=xs.split_needed(p)).select("ticker", "date", "target_fwd_return", "target")


def cross_sectional_z(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _panel(spark, data_dir).transform(ind.with_log_return)
    return xs.with_cross_sectional_z(p, split=xs.split_needed(p)).select("ticker", "date", "cross_sectional_z")
