"""Keep a stored feature matrix current as bars and headlines keep arriving.

One store holds the current bars, the stories with their daily sums, the ``series`` (every clean bar
with its averages, returns and rolling features) and the ``matrix``.  A run reads the arrivals since
the last one and recomputes only what they change:

* a ticker's series from its earliest delivered day on.  The stored row before it has the averages
  to go on from, and the 22 rows before it fill the rolling windows;
* the matrix in the months that hold such rows, or days whose sentiment changed.

All tables change in the run's one commit, which also notes the arrival times that it covers.  A run
that stops before leaves everything as it was and is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.operators.bars import CLEAN_PANEL_COLUMNS, clean_panel
from tickerflow.operators.cross_section import with_cross_sectional_z, with_rank_target
from tickerflow.operators.features import FEATURE_MATRIX_COLUMNS, SENTIMENT_COLUMNS, complete_rows, fill_neutral_sentiment, join_sentiment, with_interactions
from tickerflow.operators.indicators import EMA_OUTPUT, continue_macd, with_time_series_features
from tickerflow.operators.upsert import STORED_SCHEMA, put_bars
from tickerflow.sources import tables
from tickerflow.sources.store import Store
from tickerflow.streaming.stories import put_stories, stored_sentiment

FEEDS = ("bars_until", "headlines_until")
#: Rows before a changed one that its rolling features reach back to, with one to spare.
CONTEXT_ROWS = 22
BARS = "ticker string, date date, open double, high double, low double, close double, volume long"
SERIES_COLUMNS = ("log_return", "target_fwd_return", "price_to_sma_20", "volatility_14d", "rsi_14", "return_lag1", "return_lag2", "return_lag3", "obv_signal", "bb_width")
SERIES = ", ".join([BARS, *(f"{c} double" for c in (*EMA_OUTPUT, *SERIES_COLUMNS)), "month int"])
_DOUBLES = [c for c in FEATURE_MATRIX_COLUMNS if c not in ("ticker", "date", "volume", "macro_news_volume")]
MATRIX = ", ".join([*("%s %s" % (c, "double" if c in _DOUBLES else {"ticker": "string", "date": "date"}.get(c, "long")) for c in FEATURE_MATRIX_COLUMNS), "month int"])
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def last_run(spark: SparkSession, state_dir: str) -> tuple[int, list[dt.datetime | None]]:
    """(number, cut-off of each feed) of the last completed run; (0, [None, None]) before the first."""
    store = Store(spark, state_dir)
    return store.notes.get("run", 0), _cut_offs(store)


def _cut_offs(store: Store) -> list[dt.datetime | None]:
    micros = [store.notes.get(feed) for feed in FEEDS]
    return [None if m is None else EPOCH + dt.timedelta(microseconds=m) for m in micros]


def _arrived(df: DataFrame, column: str, after: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """Rows that arrived in a span of time, both ends included.

    More rows may land with the very stamp that the last run ended with, so that stamp is read again.
    """
    df = df if after is None else df.where(F.col(column) >= F.lit(after))
    return df if until is None else df.where(F.col(column) <= F.lit(until))


def update_feature_matrix(
    spark: SparkSession, data_dir: str, state_dir: str, until: dt.datetime | None = None
) -> DataFrame:
    """Process arrivals up to ``until`` (everything landed when None); return the current matrix.

    Each feed has a cut-off of its own, fixed before anything is read: a feed that lags behind the
    other loses nothing, and rows that land during the run are left for the next one.
    """
    store = Store(spark, state_dir)
    after = _cut_offs(store)
    until = None if until is None else until.astimezone(dt.timezone.utc)
    if until is None or any(t is None or until > t for t in after):
        feeds = ((tables.price_bars(spark, data_dir), "ingested_at"), (tables.headlines(spark, data_dir), "received_at"))
        latest = [feed.agg(F.max(F.unix_micros(column))).first()[0] for feed, column in feeds] if until is None else []
        upto = [None if m is None else EPOCH + dt.timedelta(microseconds=m) for m in latest] or [until, until]
        upto = [max(filter(None, ends), default=None) for ends in zip(upto, after)]
        new_bars, new_heads = (_arrived(feed, column, a, b) for (feed, column), a, b in zip(feeds, after, upto))
        before = stored_sentiment(store)
        put_stories(store, new_heads, tables.sentiment_lexicon(spark, data_dir), tables.sentiment_modifiers(spark, data_dir))
        months = put_series(store, put_bars(store, new_bars)) | _changed_months(before, stored_sentiment(store))
        put_matrix(store, sorted(months))
        micros = [None if t is None else (t - EPOCH) // dt.timedelta(microseconds=1) for t in upto]
        store.commit(run=store.notes.get("run", 0) + 1, **dict(zip(FEEDS, micros)))
    return store.read("matrix", MATRIX).select(*FEATURE_MATRIX_COLUMNS)


def put_series(store: Store, delivered: DataFrame) -> set[int]:
    """Recompute the series of each delivered ticker from its earliest delivered day on; returns the months changed."""
    since = delivered.groupBy("ticker").agg(F.min("date").alias("since"))
    latest = Window.partitionBy("ticker").orderBy(F.desc("date"))
    context = store.read("series", SERIES).join(since, "ticker").where("date < since")
    context = context.withColumn("back", F.row_number().over(latest)).where(F.col("back") <= CONTEXT_ROWS)
    context = context.select(*CLEAN_PANEL_COLUMNS, *EMA_OUTPUT, "back").checkpoint(eager=True)
    # The row before the change gets a new forward return.  Without one, the ticker starts afresh.
    since = since.join(context.where("back = 1").select("ticker", F.col("date").alias("before")), "ticker", "left")
    bars = store.read("bars", STORED_SCHEMA).join(since, "ticker").where("date > before OR before IS NULL")
    panel = clean_panel(context.select(*CLEAN_PANEL_COLUMNS).unionByName(bars.select(*CLEAN_PANEL_COLUMNS)))
    panel = panel.join(context.select("ticker", "date", *EMA_OUTPUT), ["ticker", "date"], "left")
    rows = with_time_series_features(continue_macd(panel)).withColumn("month", F.date_format("date", "yyyyMM").cast("int"))
    touched = since.select("ticker", "before", F.lit(True).alias("touched"))
    again = F.coalesce(F.col("touched") & (F.col("before").isNull() | (F.col("date") >= F.col("before"))), F.lit(False))
    changed = rows.join(touched, "ticker").where(again)
    changed = changed.select(*CLEAN_PANEL_COLUMNS, *EMA_OUTPUT, *SERIES_COLUMNS, "month").checkpoint(eager=True)
    # A correction may also take a ticker's first prices away, so months of bars without a row count too.
    months = {r["month"] for r in changed.select("month").unionByName(bars.select("month")).distinct().collect()}
    kept = store.read("series", SERIES, sorted(months)).join(touched, "ticker", "left").where(~again).select(*changed.columns)
    if months:
        store.write("series", kept.unionByName(changed), "month", sorted(months))
    return months


def _changed_months(before: DataFrame, after: DataFrame) -> set[int]:
    """Months with a day whose sentiment row came, went or changed."""
    old, new = (df.select("date", F.struct(*SENTIMENT_COLUMNS).alias(name)) for df, name in ((before, "old"), (after, "new")))
    days = old.join(new, "date", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return {r["m"] for r in days.select(F.date_format("date", "yyyyMM").cast("int").alias("m")).distinct().collect()}


def put_matrix(store: Store, months: list[int]) -> None:
    """Rebuild the matrix of these months from the stored series and daily sentiment."""
    if months:
        rows = store.read("series", SERIES, months).transform(with_rank_target).transform(with_cross_sectional_z)
        rows = join_sentiment(rows, stored_sentiment(store)).transform(fill_neutral_sentiment).transform(with_interactions)
        store.write("matrix", complete_rows(rows).withColumn("month", F.date_format("date", "yyyyMM").cast("int")), "month", months)


def arrival_cutoffs(spark: SparkSession, data_dir: str, runs: int = 3) -> list[dt.datetime]:
    """Evenly spaced arrival-time cut-offs over the bar feed, for replaying it in ``runs`` runs."""
    probs = [i / runs for i in range(1, runs)]
    q = tables.price_bars(spark, data_dir).agg(F.percentile_approx(F.unix_micros("ingested_at"), probs).alias("q")).first()["q"]
    return [EPOCH + dt.timedelta(microseconds=int(v)) for v in q]

