"""What arrives late, twice, out of order or in another format, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import gzip
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tickerflow import FEATURES
from tickerflow.operators import features, news, point_in_time
from tickerflow.operators.bars import clean_panel, current_bars
from tickerflow.operators.history import bar_history, bars_as_of, merge_history
from tickerflow.operators.indicators import with_time_series_features
from tickerflow.operators.point_in_time import known_sentiment, point_in_time_features
from tickerflow.sources.csv_files import read_csv, write_csv
from tickerflow.sources.tables import HEADLINES, PRICE_BARS, SENTIMENT_LEXICON, SENTIMENT_MODIFIERS

UTC = dt.timezone.utc
START = dt.date(2021, 3, 1)
NEWS = "headline_id long, published string, title string"


def made_up_bars(days=45, tickers=("A", "B", "C"), seed=1):
    """Bars that arrive at 22:00 on their day; some late, some corrected, some halted."""
    rng, rows = random.Random(seed), []
    for ticker in tickers:
        close = 50.0
        for i in range(days):
            day = START + dt.timedelta(days=i)
            close = round(close * rng.uniform(0.97, 1.03), 2)
            arrived = dt.datetime(day.year, day.month, day.day, 22, tzinfo=UTC) + dt.timedelta(days=rng.choice([0] * 20 + [3, 9]))
            price = None if rng.random() < 0.05 else close
            rows.append((ticker, str(day), price, close, close, price, None, rng.randint(1, 900), arrived))
            if rng.random() < 0.08:
                rows.append((ticker, str(day), close, close, close, round(close * 1.01, 2), None, 5, arrived + dt.timedelta(days=rng.randint(0, 12))))
    return rows


def made_up_news(days=45, seed=2):
    rng, rows = random.Random(seed), []
    for i in range(days * 3):
        day = START + dt.timedelta(days=rng.randrange(days))
        arrived = dt.datetime(day.year, day.month, day.day, 15, tzinfo=UTC) + dt.timedelta(days=rng.choice([0] * 6 + [2, 5]))
        title = f"Stocks {rng.choice(['surge', 'plunge', 'rest'])} {i}"
        rows.append((i, str(day), title, None, None, arrived))
        if i % 9 == 0:  # an earlier delivery, which may land last, names another day
            rows.append((i, str(day - dt.timedelta(days=1)), title, None, None, arrived - dt.timedelta(hours=20)))
    return rows


@pytest.fixture(scope="module")
def feeds(spark):
    bars, heads = spark.createDataFrame(made_up_bars(), PRICE_BARS), spark.createDataFrame(made_up_news(), HEADLINES)
    words = spark.createDataFrame([("surge", 2.0), ("plunge", -2.5)], SENTIMENT_LEXICON), spark.createDataFrame([("not", "negator")], SENTIMENT_MODIFIERS)
    return bars.cache(), heads.cache(), *words


def built_from_scratch(bars, heads, lexicon, modifiers):
    sentiment = news.macro_sentiment(news.score_headlines(news.clean_headlines(heads)[0], lexicon, modifiers))
    return features.feature_rows(clean_panel(bars), sentiment)


def test_each_date_sees_what_had_arrived(spark, feeds):
    bars, heads, *words = feeds
    got = point_in_time_features(bars, known_sentiment(heads, *words)).toPandas()
    assert got["date"].nunique() > 20
    for day in sorted(got["date"].unique())[::8]:
        cut_off = F.lit(dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC) + dt.timedelta(days=1))
        rows = built_from_scratch(bars.where(F.col("ingested_at") <= cut_off), heads.where(F.col("received_at") <= cut_off), *words)
        needed = [c for c in features.FEATURE_MATRIX_COLUMNS if c not in ("target", "target_fwd_return")]
        expected = rows.where(F.col("date") == F.lit(day)).dropna(subset=needed).select("ticker", "date", *FEATURES)
        assert_same_rows(got[got["date"] == day], expected.toPandas(), ["ticker"], rel=1e-9)


def test_a_restated_history_passes_on_no_more_rows_than_its_dates_need(spark, monkeypatch):
    bars, passed = spark.createDataFrame(made_up_bars(days=120), PRICE_BARS), []
    monkeypatch.setattr(point_in_time, "with_time_series_features", lambda rows: passed.append(rows) or with_time_series_features(rows))
    own = point_in_time.known_returns(bars).count()
    histories = passed[0].select("ticker").distinct().count()
    assert histories > 20 and own < passed[0].count() <= own + 20 * histories


def test_history_restores_any_past_state(spark, feeds, tmp_path):
    bars, path = feeds[0], str(tmp_path / "history")
    for part in reversed(bars.randomSplit([1.0, 1.0], seed=5)):
        merge_history(spark, path, part)
    time = dt.datetime(2021, 3, 25, 22, tzinfo=UTC)
    values = ["ticker", "date", "open", "close", "volume"]
    got = bars_as_of(bar_history(spark, path), time).select(*values).toPandas()
    assert_same_rows(got, current_bars(bars.where(F.col("ingested_at") <= F.lit(time))).select(*values).toPandas(), ["ticker", "date"])


ODD_TITLES = ['say "hi", twice', " blanks ", "two\nlines\r\nthree", "back\\slash\\", "n/a", "null", '"', "ünï 日本 😀", "", None, "a,b;c"]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    rows = spark.createDataFrame([(i, "2021-03-01 ", t) for i, t in enumerate(ODD_TITLES)], NEWS)
    write_csv(rows.select(F.lit("x").alias("extra"), F.col("title").alias("TITLE"), "published", F.col("headline_id").alias("Headline_Id")), str(tmp_path / "a"))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress('\ufeffPublished,"a ""b""\nname",Headline_ID,Title\n2021,1,99,plain\n'.encode()))
    got = read_csv(spark, str(tmp_path), rows.schema)
    assert got.schema == rows.schema
    assert sorted(map(tuple, got.collect()), key=str) == sorted([*((i, "2021-03-01 ", t or None) for i, t in enumerate(ODD_TITLES)), (99, "2021", "plain")], key=str)
    (tmp_path / "c.csv").write_text("headline_id,title\n5,x\n")
    with pytest.raises(ValueError, match="published"):
        read_csv(spark, str(tmp_path), rows.schema)
