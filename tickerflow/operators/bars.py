"""Vendor bars: current row per ticker and day, and the clean panel.

The feed re-delivers rows and later corrects them, so every bar job first
reduces it to the *current* row of each (ticker, day): the latest
``ingested_at``, ties going to the date text that sorts last.  That
reduction is a grouped ``max`` over a struct, i.e. a hash aggregate with a
map-side partial step: exact copies collapse before the shuffle, so a key
holding a huge group of re-deliveries costs one partial row per task, not a
skewed partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import by_ticker, leading_day, nan_to_null, running

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume", "ingested_at")
RAW_PANEL_COLUMNS = ("ticker", "date", *BAR_VALUES)
CLEAN_PANEL_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")


def with_bar_day(bars: DataFrame) -> DataFrame:
    """Add ``day`` (date of the first ten characters of ``date``) and turn NaN prices into NULL."""
    cols = {c: nan_to_null(c) for c in ("open", "high", "low", "close", "adj_close") if c in bars.columns}
    return bars.withColumns(cols).withColumn("day", leading_day("date"))


def current_bars(bars: DataFrame, columns: tuple[str, ...] = BAR_VALUES) -> DataFrame:
    """One row per (ticker, day): the latest delivery, ties to the date text sorting last.

    Rows without a readable day are dropped.  Output columns: ticker, date
    (the day) and ``columns`` as delivered.
    """
    rows = with_bar_day(bars).where(F.col("day").isNotNull())
    latest = F.max(F.struct("ingested_at", F.col("date").alias("date_text"), *[c for c in columns if c != "ingested_at"]))
    return (
        rows.groupBy("ticker", "day")
        .agg(latest.alias("cur"))
        .select("ticker", F.col("day").alias("date"), *[F.col(f"cur.{c}").alias(c) for c in columns])
    )


def forward_fill(panel: DataFrame, columns=PRICE_COLUMNS) -> DataFrame:
    """Carry each column's latest non-null value forward within a ticker, without limit."""
    w = running(by_ticker())
    return panel.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def clean_panel(bars: DataFrame) -> DataFrame:
    """Raw feed (or raw panel) to clean panel.

    Current row per ticker and day, prices forward-filled per ticker, a
    missing volume becomes 0, rows still without a close (before a ticker's
    first price) are dropped.  Open, high or low may stay NULL.
    """
    if "day" in bars.columns or bars.schema["date"].dataType.typeName() == "date":
        cur = bars
    else:
        cur = current_bars(bars, ("open", "high", "low", "close", "volume", "ingested_at"))
    return (
        cur.transform(forward_fill)
        .withColumn("volume", F.coalesce(F.col("volume"), F.lit(0).cast("bigint")))
        .where(F.col("close").isNotNull())
        .select(*CLEAN_PANEL_COLUMNS)
    )


def restrict_bars(
    bars: DataFrame, universe: DataFrame, start: date | str, end: date | str
) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into (kept, quarantined) for a research universe and day range.

    Kept rows have a readable day in ``[start, end)`` and a ticker that is a
    universe ticker (exact text).  Quarantined rows carry a ``reason``:
    ``unreadable_date`` or ``unknown_ticker``.  Rows outside the day range
    are simply not loaded.  The universe is joined, not collected: Spark sees
    its runtime size and broadcasts it when small.
    """
    members = universe.select(F.col("ticker").alias("u_ticker"), F.lit(True).alias("listed"))
    tagged = with_bar_day(bars).join(members, F.col("ticker") == F.col("u_ticker"), "left").drop("u_ticker")
    reason = (
        F.when(F.col("day").isNull(), F.lit("unreadable_date"))
        .when(F.col("listed").isNull(), F.lit("unknown_ticker"))
    )
    tagged = tagged.withColumn("reason", reason).drop("listed")
    in_range = (F.col("day") >= F.lit(start).cast("date")) & (F.col("day") < F.lit(end).cast("date"))
    kept = tagged.where(F.col("reason").isNull() & in_range).drop("reason", "day")
    quarantined = tagged.where(F.col("reason").isNotNull()).drop("day")
    return kept, quarantined


def raw_panel(bars: DataFrame) -> DataFrame:
    """Current delivered row per ticker and day, nothing filled (the raw panel table)."""
    return current_bars(bars).select(*RAW_PANEL_COLUMNS)


def ingest_bars(bars: DataFrame, universe: DataFrame, start="2020-01-01", end="2025-01-01") -> DataFrame:
    kept, _ = restrict_bars(bars, universe, start, end)
    return raw_panel(kept)
