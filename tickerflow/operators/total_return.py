"""Closes adjusted for dividends, so that returns include what shareholders were paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.columns import by_ticker
from tickerflow.operators.indicators import log_return


def dividend_amounts(actions: DataFrame) -> DataFrame:
    """(ticker, date, amount): each dividend per share as counted after all later splits.

    Repeated actions count once; values that are no positive number are ignored.
    """
    known = actions.where("value > 0 AND NOT isnan(value) AND value < double('infinity')").select("ticker", "ex_date", "kind", "value").distinct()
    dividends = known.where("kind = 'dividend'").select("ticker", F.col("ex_date").alias("date"), F.col("value").alias("paid"))
    splits = known.where("kind = 'split'").select(F.col("ticker").alias("split_ticker"), F.col("ex_date").alias("split_date"), F.col("value").alias("shares"))
    later = (F.col("ticker") == F.col("split_ticker")) & (F.col("split_date") > F.col("date"))
    shares = F.coalesce(F.product("shares"), F.lit(1.0))
    return dividends.join(splits, later, "left").groupBy("ticker", "date", "paid").agg(shares.alias("shares")).select("ticker", "date", (F.col("paid") / F.col("shares")).alias("amount"))


def total_return_panel(clean: DataFrame, actions: DataFrame) -> DataFrame:
    """ticker, date, close, adj_factor, adj_close and total_return of every clean-panel row.

    ``clean`` holds prices adjusted for splits.  A dividend lowers all closes before its ex-date by
    its share of the last of them.  One without a row on both sides, or not below that close, is
    ignored.  ``total_return`` is the log return of ``adj_close``, NULL where that of close is.
    """
    # Dividends stand before the rows of their own date, so the row before each is the one it is measured by.
    rows = clean.select("ticker", "date", "close", F.lit(None).cast("double").alias("amount"))
    events = rows.unionByName(dividend_amounts(actions).withColumn("close", F.lit(None).cast("double")))
    in_order = Window.partitionBy("ticker").orderBy("date", F.col("close").isNotNull())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    after = in_order.rowsBetween(1, Window.unboundedFollowing)
    row_date = F.when(F.col("close").isNotNull(), F.col("date"))
    found = events.withColumns(
        {"base": F.last("close", ignorenulls=True).over(before), "base_date": F.last(row_date, ignorenulls=True).over(before), "next": F.max(row_date).over(after)}
    )
    found = found.where("amount < base AND next IS NOT NULL")
    factors = found.groupBy("ticker", F.col("base_date").alias("date")).agg(F.product(1 - F.col("amount") / F.col("base")).alias("factor"))
    panel = clean.withColumn("log_return", log_return()).join(factors, ["ticker", "date"], "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    later = by_ticker().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    panel = panel.withColumn("adj_factor", F.product("factor").over(later)).withColumn("adj_close", F.col("close") * F.col("adj_factor"))
    ratio = F.try_divide(F.col("adj_close"), F.lag("adj_close").over(by_ticker()))
    return panel.withColumn("ratio", ratio).select("ticker", "date", "close", "adj_factor", "adj_close", F.when(F.col("log_return").isNotNull(), F.ln("ratio")).alias("total_return"))
