"""Features as they could be known on each date, from what had arrived by then.

A date's cut-off is noon UTC on the next calendar day.  Most of a ticker's history is the same on
the next date, with one more row; only a late or corrected bar restates it.  Between two such dates
one version of the history serves all dates, since features look back only.  So each ticker's dates
are cut into spans where its history is restated, the usual panel operators run over one version of
the history per span, and each span gives the rows of its own dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow import FEATURES
from tickerflow.functions.columns import by_ticker
from tickerflow.operators import news
from tickerflow.operators.bars import PRICE_COLUMNS, clean_panel, with_bar_day
from tickerflow.operators.cross_section import with_cross_sectional_z
from tickerflow.operators.features import FEATURE_MATRIX_COLUMNS, fill_neutral_sentiment, join_sentiment, with_interactions
from tickerflow.operators.indicators import with_macd, with_time_series_features

#: From a date's midnight (UTC) to its cut-off.
CUT_OFF_HOURS = 36
HOUR, DAY = 3_600_000_000, 86_400_000_000
NOT_KNOWN_YET = ("target_fwd_return", "target")
FOREVER = "9999-12-31"
#: Features of a row use no more rows before it, but for the exponential averages.
LOOK_BACK = 20


def first_seen(arrived: str) -> Column:
    """The first date whose cut-off is at or after the arrival time."""
    micros = F.unix_micros(arrived) - F.lit(CUT_OFF_HOURS * HOUR)
    return F.date_from_unix_date((-F.floor(-micros / F.lit(DAY))).cast("int"))


def bar_versions(bars: DataFrame) -> DataFrame:
    """Every state of each (ticker, date) bar, with the dates ``seen`` to ``until`` (exclusive) that see it."""
    rows = with_bar_day(bars).where(F.col("day").isNotNull()).withColumn("seen", F.greatest(first_seen("ingested_at"), "day"))
    values = [*PRICE_COLUMNS, "volume"]
    latest = F.max(F.struct("ingested_at", F.col("date").alias("text"), *values)).alias("latest")
    states = rows.groupBy("ticker", "day", "seen").agg(latest).select("ticker", F.col("day").alias("date"), "seen", F.struct(*(f"latest.{c}" for c in values)).alias("bar"))
    own = Window.partitionBy("ticker", "date").orderBy("seen")
    # A delivery that repeats the values before it restates nothing.
    first, before = F.row_number().over(own) == 1, F.lag("bar").over(own)
    states = states.withColumns({"first": first, "before": before}).where(F.col("first") | ~F.col("bar").eqNullSafe(F.col("before")))
    return states.select("ticker", "date", "seen", F.lead("seen", 1, FOREVER).over(own).cast("date").alias("until"), "bar.*")


def restated_panels(versions: DataFrame) -> DataFrame:
    """The raw panel of each ticker's history, once for each span of dates that sees the same one.

    ``history`` names the span: its first date, then the ticker.  Rows grow with a ticker's late and
    corrected bars, never with the number of dates.
    """
    restated = versions.where("seen > date").select("ticker", F.col("seen").alias("first"))
    begun = versions.select("ticker", F.lit("0001-01-01").cast("date").alias("first"))
    spans = restated.unionByName(begun).distinct()
    spans = spans.withColumn("end", F.lead("first", 1, FOREVER).over(Window.partitionBy("ticker").orderBy("first")).cast("date"))
    seen = versions.join(spans, "ticker").where("seen < end AND until >= end")
    return seen.select(F.concat(F.date_format("first", "yyyy-MM-dd"), "ticker").alias("history"), "date", *PRICE_COLUMNS, "volume")


def known_returns(bars: DataFrame) -> DataFrame:
    """The clean panel's rows with their time-series features, each as its own date's cut-off shows it.

    Exponential averages take a span's whole history.  All other features look back ``LOOK_BACK`` rows
    at most, so only so many rows before the span's own dates go on to them.
    """
    panel = clean_panel(restated_panels(bar_versions(bars)).withColumnRenamed("history", "ticker"))
    first = F.substring("ticker", 1, 10).cast("date")
    needed = F.coalesce(F.lead("date", LOOK_BACK).over(by_ticker()) >= first, F.lit(True))
    rows = with_macd(panel.withColumn("needed", needed)).where("needed").drop("needed")
    # A history ends before the next span begins, so it has no dates after its own.
    own = with_time_series_features(rows).where(F.col("date") >= first)
    return own.withColumn("ticker", F.substring("ticker", 11, 1 << 30))


def known_sentiment(headlines: DataFrame, lexicon: DataFrame, modifiers: DataFrame, start: str = news.DEFAULT_START, end: str = news.DEFAULT_END) -> DataFrame:
    """The daily macro sentiment row of each date, as that date's cut-off shows it.

    A story counts through its first delivery, so it is seen from one date on.  Late stories change
    what later dates see of the news days before them.
    """
    stories = news.validate_stories(headlines).where("reason IS NULL").withColumn("seen", F.greatest(first_seen("received_at"), "date"))
    scored = news.score_headlines(stories.select("headline_id", "date", "title", "seen"), lexicon, modifiers)
    scored = scored.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    added = scored.groupBy("date", "seen").agg(F.sum("score").alias("score"), F.count("*").alias("stories"))
    own = Window.partitionBy("date").orderBy("seen")
    states = added.select(
        "date", "seen", F.lead("seen", 1, FOREVER).over(own).cast("date").alias("until"), F.sum("score").over(own).alias("score"), F.sum("stories").over(own).alias("stories")
    ).select("date", "seen", "until", (F.col("score") / F.col("stories")).alias("mean"), "stories")
    # The third latest news day is no earlier than the third latest of those that had news on time.
    timely = states.where("seen = date").select(F.col("date").alias("today"))
    earliest = F.coalesce(F.lag("today", 2).over(Window.orderBy("today")), F.lit(start).cast("date"))
    looked_at = timely.select("today", earliest.alias("from")).select("today", F.explode(F.sequence("from", "today")).alias("date"))
    seen = looked_at.join(states, "date").where("seen <= today AND today < until")
    latest = seen.groupBy("today").agg(F.slice(F.sort_array(F.collect_list(F.struct("date", "mean", "stories")), asc=False), 1, 3).alias("days"))
    mean = F.aggregate("days.mean", F.lit(0.0), lambda a, x: a + x) / 3
    return latest.where(F.size("days") == 3).select(
        F.col("today").alias("date"), F.col("days")[0].mean.alias("macro_sentiment"), F.col("days")[0].stories.alias("macro_news_volume"), mean.alias("macro_sentiment_3d")
    )


def point_in_time_features(bars: DataFrame, sentiment: DataFrame) -> DataFrame:
    """ticker, date and the sixteen features of every date, from ``bars`` and ``known_sentiment`` as that date saw them.

    What arrives after a date's cut-off never changes its rows or earlier ones.  A bar that was late
    for its own date gives no row, but counts in the history of all dates that see it.
    """
    rows = join_sentiment(with_cross_sectional_z(known_returns(bars)), sentiment)
    rows = rows.transform(fill_neutral_sentiment).transform(with_interactions)
    return rows.dropna(subset=[c for c in FEATURE_MATRIX_COLUMNS if c not in NOT_KNOWN_YET]).select("ticker", "date", *FEATURES)
