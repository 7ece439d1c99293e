"""The stories table (one row per headline id, its earliest delivery, scored) and daily sums of its scores.

Stories are kept by the month they first arrived in, so a merge rewrites the current month and the
few older ones whose stories an even earlier delivery replaces.  Only such new stories are scored.
Daily sums change by what a merge adds and takes away; they are exact decimals, so nothing is left
behind when a story moves to another day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators import news
from tickerflow.sources.stage import ensure_checkpoint_dir
from tickerflow.sources.store import Store

DELIVERY = ("received_at", "published", "title")
STORIES = "headline_id long, received_at timestamp, published string, title string, date date, reason string, score double, month int"
DAILY = "date date, score decimal(38, 18), stories long, year int"


def put_stories(store: Store, deliveries: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> None:
    """Merge headline deliveries into the store's ``stories`` and ``daily_news``, without a commit."""
    ensure_checkpoint_dir(deliveries.sparkSession)
    fresh = news.first_deliveries(deliveries.select("headline_id", *DELIVERY))
    stories = store.read("stories", STORIES)
    known = stories.join(fresh.select("headline_id"), "headline_id", "left_semi").select("headline_id", F.struct(*DELIVERY).alias("known"), "month", F.struct("date", "score").alias("old"))
    fresh = fresh.join(known, "headline_id", "left").where(F.col("known").isNull() | (F.struct(*DELIVERY) < F.col("known")))
    fresh = fresh.select("headline_id", *DELIVERY, F.col("month").alias("old_month"), "old")
    scored = _scored(fresh, lexicon, modifiers).checkpoint(eager=True)
    months = [r["m"] for r in scored.select(F.explode(F.array("month", "old_month")).alias("m")).where("m IS NOT NULL").distinct().collect()]
    if not months:
        return
    kept = store.read("stories", STORIES, months).join(scored.select("headline_id"), "headline_id", "left_anti")
    store.write("stories", kept.unionByName(scored.drop("old", "old_month")), "month", months)
    _put_daily(store, scored)


def _scored(fresh: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Validate new stories and score the clean ones."""
    stories = fresh.withColumn("date", news.published_day("published")).withColumn("month", F.date_format("received_at", "yyyyMM").cast("int"))
    stories = stories.withColumn("reason", news.failure_reason())
    clean = news.score_headlines(stories.where("reason IS NULL"), lexicon, modifiers)
    return clean.unionByName(stories.where("reason IS NOT NULL").withColumn("score", F.lit(None).cast("double")))


def _put_daily(store: Store, scored: DataFrame) -> None:
    """Add new stories to their days' sums, and take those that they replace away."""
    changes = scored.select(F.inline(F.array(F.struct("date", "score", F.lit(1).alias("sign")), F.struct("old.date", "old.score", F.lit(-1).alias("sign"))))).where("score IS NOT NULL")
    changes = changes.select("date", (F.col("score").cast("decimal(20, 18)") * F.col("sign")).cast("decimal(38, 18)").alias("score"), F.col("sign").cast("long").alias("stories"), F.year("date").alias("year"))
    changes = changes.groupBy("date", "year").agg(F.sum("score").cast("decimal(38, 18)").alias("score"), F.sum("stories").alias("stories")).checkpoint(eager=True)
    years = [r["year"] for r in changes.select("year").distinct().collect()]
    if not years:
        return
    sums = store.read("daily_news", DAILY, years).unionByName(changes).groupBy("date", "year")
    sums = sums.agg(F.sum("score").cast("decimal(38, 18)").alias("score"), F.sum("stories").alias("stories")).where("stories > 0")
    store.write("daily_news", sums, "year", years)


def stored_sentiment(store: Store, start: str = news.DEFAULT_START, end: str = news.DEFAULT_END) -> DataFrame:
    """The macro sentiment table from the daily sums: one row per news day, no story is read."""
    daily = store.read("daily_news", DAILY).where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return news.smoothed(daily.select("date", (F.col("score").cast("double") / F.col("stories")).alias("macro_sentiment"), F.col("stories").alias("macro_news_volume")))
