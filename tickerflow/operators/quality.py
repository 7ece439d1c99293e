"""Load-validation reports for the bar feed, the news feed and the universe.

Each report is a handful of grouped aggregates; nothing is collected, and the
only joins are between per-ticker tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.bars import clean_panel, with_bar_day
from tickerflow.operators.news import DEFAULT_END, DEFAULT_START, validate_stories

BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "ingested_at")


def panel_quality_report(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Per ticker: what the feed delivered and what cleaning does to it."""
    rows = with_bar_day(bars)
    raw = rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("raw_rows"))
    distinct = rows.select(*BAR_COLUMNS).distinct().groupBy("ticker").agg(F.count(F.lit(1)).alias("distinct_rows"))

    days = (
        rows.where(F.col("day").isNotNull())
        .groupBy("ticker", "day")
        .agg(
            F.count_distinct("ingested_at").alias("deliveries"),
            F.max(F.struct("ingested_at", "date", "close")).alias("cur"),
        )
        .withColumn("priced", F.col("cur.close").isNotNull())
    )
    first_priced = F.min(F.when(F.col("priced"), F.col("day"))).over(Window.partitionBy("ticker"))
    days = days.withColumn("first_priced", first_priced)
    per_day = days.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("deliveries") >= 2).alias("revised_days"),
        F.count_if(~F.col("priced")).alias("null_close_days"),
        F.count_if(F.col("first_priced").isNull() | (F.col("day") < F.col("first_priced"))).alias("leading_dropped"),
        F.min("first_priced").alias("first_date"),
        F.max(F.when(F.col("day") >= F.col("first_priced"), F.col("day"))).alias("last_date"),
    )
    members = universe.select("ticker", F.lit(True).alias("in_universe"))
    out = raw.join(distinct, "ticker", "left").join(per_day, "ticker", "left").join(members, "ticker", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "ticker",
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        (F.col("raw_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.coalesce("days", zero).alias("days"),
        F.coalesce("revised_days", zero).alias("revised_days"),
        F.coalesce("null_close_days", zero).alias("null_close_days"),
        F.coalesce("leading_dropped", zero).alias("leading_dropped"),
        (F.coalesce("days", zero) - F.coalesce("leading_dropped", zero)).alias("clean_rows"),
        "first_date",
        "last_date",
        F.coalesce("in_universe", F.lit(False)).alias("in_universe"),
    )


def headline_quality_report(headlines: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One row: rows and stories lost at each validation step, and what is left in range."""
    raw = headlines.agg(F.count(F.lit(1)).alias("raw_rows"))
    stories = validate_stories(headlines)
    clean = F.col("reason").isNull()
    in_range = clean & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    counts = stories.agg(
        F.count(F.lit(1)).alias("stories"),
        F.count_if(F.col("reason") == "bad_date").alias("bad_date"),
        F.count_if(F.col("reason") == "no_title").alias("no_title"),
        F.count_if(clean).alias("clean"),
        F.count_if(in_range).alias("in_range"),
        F.count_distinct(F.when(in_range, F.col("date"))).alias("news_days"),
    )
    return raw.crossJoin(counts).select(
        F.col("raw_rows").cast("bigint"),
        (F.col("raw_rows") - F.col("stories")).cast("bigint").alias("repeated_ids"),
        F.col("stories").cast("bigint"),
        F.col("bad_date").cast("bigint"),
        F.col("no_title").cast("bigint"),
        F.col("clean").cast("bigint"),
        F.col("in_range").cast("bigint"),
        F.col("news_days").cast("bigint"),
    )


def universe_coverage(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Universe versus feed: tickers without bars, bar tickers outside it, bars outside listing."""
    clean = clean_panel(bars)
    listing = universe.select("ticker", "listed_on", "delisted_on")
    outside = (F.col("date") < F.col("listed_on")) | (
        F.col("delisted_on").isNotNull() & (F.col("date") > F.col("delisted_on"))
    )
    per = (
        clean.select("ticker", "date")
        .join(listing, "ticker", "left")
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("bar_days"),
            F.min("date").alias("first_bar_date"),
            F.max("date").alias("last_bar_date"),
            F.count_if(outside).alias("outside"),
        )
    )
    feed = bars.select("ticker").distinct()
    members = universe.select("ticker", F.lit(True).alias("member"))
    names = feed.join(members, "ticker", "full")
    out = names.join(per, "ticker", "left")
    in_u = F.coalesce("member", F.lit(False))
    bar_days = F.coalesce("bar_days", F.lit(0).cast("bigint"))
    status = F.when(in_u & (bar_days == 0), F.lit("no_bars")).when(~in_u, F.lit("not_in_universe")).otherwise(F.lit("ok"))
    return out.select(
        "ticker",
        in_u.alias("in_universe"),
        bar_days.alias("bar_days"),
        "first_bar_date",
        "last_bar_date",
        F.when(in_u, F.coalesce("outside", F.lit(0).cast("bigint"))).alias("outside_listing"),
        status.alias("status"),
    )
