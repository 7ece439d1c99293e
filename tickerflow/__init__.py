"""tickerflow: panel time-series research on Spark.

Daily equity bars and a market-news feed go in; a clean panel, a daily
news-sentiment series, a sixteen-feature matrix, walk-forward random-forest
predictions, portfolio backtests and return diagnostics come out.  Every
operator is a ``DataFrame -> DataFrame`` function so that stages chain with
``DataFrame.transform`` and Catalyst sees one plan per job.
"""

FEATURES = (
    "macro_sentiment",
    "macro_news_volume",
    "macro_sentiment_3d",
    "price_to_sma_20",
    "volatility_14d",
    "rsi_14",
    "return_lag1",
    "return_lag2",
    "return_lag3",
    "obv_signal",
    "macd_histogram",
    "bb_width",
    "cross_sectional_z",
    "sentiment_x_vol",
    "sentiment_x_zscore",
    "sentiment_x_sma",
)
