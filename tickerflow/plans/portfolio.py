"""Portfolio jobs: the bars-only reversal strategy and the backtest of stored predictions."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import indicators as ind
from tickerflow.operators import portfolio as ops
from tickerflow.plans import inputs
from tickerflow.sources.stage import materialize, run_folder, write_table

log = logging.getLogger(__name__)


def with_reversal_signal(rows: DataFrame) -> DataFrame:
    """prediction = -return_lag1: yesterday's biggest losers rank first (short-term reversal)."""
    return rows.withColumn("prediction", -F.col("return_lag1"))


def reversal_rows(clean: DataFrame) -> DataFrame:
    """Clean-panel rows with the reversal signal, volatility and a forward return, from bars alone."""
    rows = (
        clean.transform(ind.with_log_return)
        .transform(ind.with_forward_return)
        .transform(ind.with_lagged_returns)
        .transform(ind.with_volatility)
    )
    rows = rows.where(
        F.col("return_lag1").isNotNull() & F.col("volatility_14d").isNotNull() & F.col("target_fwd_return").isNotNull()
    )
    return rows.select("ticker", "date", "volatility_14d", "target_fwd_return", "return_lag1").transform(with_reversal_signal)


def reversal_portfolio(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Daily returns and equity of the five biggest prior-day losers, inverse-volatility
    weighted, against the equal-weight benchmark of the same rows."""
    return ops.backtest(reversal_rows(inputs.clean_panel(spark, data_dir)), top_n)


def drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum drawdown of the reversal strategy and its benchmark, with peak, trough and recovery."""
    return ops.drawdowns(reversal_portfolio(spark, data_dir))


def backtest_job(spark: SparkSession, predictions: DataFrame, out_dir: str, top_n: int = 5) -> DataFrame:
    """Write the daily backtest table and its metrics under ``out_dir``; return the daily table."""
    daily_path = os.path.join(out_dir, "backtest")
    write_table(ops.backtest(predictions, top_n), daily_path)
    daily = spark.read.parquet(daily_path)
    metrics_path = os.path.join(out_dir, "backtest_metrics")
    write_table(ops.backtest_metrics(daily), metrics_path)
    for row in spark.read.parquet(metrics_path).collect():
        log.info("backtest %s: %s", row["portfolio"], row.asDict())
    return daily


def quintile_report(predictions: DataFrame) -> DataFrame:
    """Next-day return by fifth of the predictions; logs how far the top fifth is above the bottom one."""
    spark = predictions.sparkSession
    quintiles = materialize(spark, ops.quintile_returns(ops.top_picks(predictions)), os.path.join(run_folder(spark, "quintile_returns"), "quintiles"))
    mean = {row["quintile"]: row["mean_return"] for row in quintiles.collect()}
    if mean:
        log.info("top quintile minus bottom quintile: %.6f a day", mean[1] - mean[5])
    return quintiles
