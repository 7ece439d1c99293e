"""Keyed merges, streams and the incremental update against their batch equivalents.

The feeds are split by Spark into several files or batches, landed in
shuffled order, and the results compared with the one-shot batch jobs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tickerflow.operators import bars as bars_ops
from tickerflow.operators import features, news
from tickerflow.plans.features import feature_matrix
from tickerflow.sources import tables
from tickerflow.sources.stage import read_stage, write_stage
from tickerflow.streaming.incremental import arrival_cutoffs, last_run, update_feature_matrix


def _land(df, staging, name, pieces, seed):
    """Split ``df`` into ``pieces`` single Parquet files under ``staging``; returns their paths."""
    files = []
    for i, part in enumerate(df.randomSplit([1.0] * pieces, seed=seed)):
        path = os.path.join(staging, f"{name}-{i}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        (leaf,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
        files.append(os.path.join(path, leaf))
    return files


def _move(files, landing, name):
    for i, f in enumerate(files):
        os.rename(f, os.path.join(landing, f"{name}-{i}.parquet"))


def _from_scratch(spark, folder, until):
    """The feature matrix built in one batch from the rows arrived by ``until``."""
    bars = tables.price_bars(spark, folder).where(F.col("ingested_at") <= F.lit(until))
    heads = tables.headlines(spark, folder).where(F.col("received_at") <= F.lit(until))
    clean, _ = news.clean_headlines(heads)
    scored = news.score_headlines(clean, tables.sentiment_lexicon(spark, folder), tables.sentiment_modifiers(spark, folder))
    return features.feature_matrix(bars_ops.clean_panel(bars), news.macro_sentiment(scored))


def test_incremental_update_equals_a_full_build(spark, data_root, tmp_path):
    folder = data_dir(data_root, "sf0.01")
    state = str(tmp_path / "state")
    (cut,) = arrival_cutoffs(spark, folder, 2)
    first = update_feature_matrix(spark, folder, state, cut)
    assert first.count() > 0
    assert_same_rows(first.toPandas(), _from_scratch(spark, folder, cut).toPandas(), ["ticker", "date"], rel=1e-9)
    final = update_feature_matrix(spark, folder, state, None)
    assert last_run(spark, state)[0] == 2
    again = update_feature_matrix(spark, folder, state, cut)
    assert again.count() == final.count()
    assert_same_rows(final.toPandas(), feature_matrix(spark, folder).toPandas(), ["ticker", "date"], rel=1e-9)


def test_sentiment_of_a_story_follows_its_earliest_delivery(spark):
    t0 = dt.datetime(2021, 3, 1, 12)
    rows = [
        (1, "2021-03-01 09:00:00", "Stocks surge", t0 + dt.timedelta(days=2)),
        (1, "2021-03-02 09:00:00", "Stocks plunge", t0),  # first delivery of story 1, landed last below
    ]
    df = spark.createDataFrame(rows, "headline_id long, published string, title string, received_at timestamp")
    clean, _ = news.clean_headlines(df)
    assert [(r.date, r.title) for r in clean.collect()] == [(dt.date(2021, 3, 2), "Stocks plunge")]


def test_stage_tables_round_trip_as_csv_and_parquet(spark, data_root, tmp_path):
    folder = data_dir(data_root, "sf0.001")
    clean = bars_ops.clean_panel(tables.price_bars(spark, folder))
    schema = clean.schema
    for fmt in ("csv", "parquet"):
        path = str(tmp_path / fmt)
        write_stage(clean, path, fmt)
        back = read_stage(spark, path, schema, fmt)
        assert_same_rows(back.toPandas(), clean.toPandas(), ["ticker", "date"], rel=1e-12)
    try:
        read_stage(spark, str(tmp_path / "missing"), schema)
    except FileNotFoundError:
        pass
    else:
        raise AssertionError("a missing stage table must be an error")


def test_deny_list_selects_the_sixteen_features(spark, data_root):
    from tickerflow import FEATURES
    from tickerflow.operators.walk_forward import feature_columns

    matrix = feature_matrix(spark, data_dir(data_root, "sf0.001"))
    assert feature_columns(matrix) == list(FEATURES)


def test_a_feed_that_lags_behind_loses_no_rows(spark, data_root, tmp_path):
    """Bars that land late, stamped before the newest headline, still reach the matrix."""
    source, landed = data_dir(data_root, "sf0.001"), tmp_path / "landed"
    for name in ("headlines", "sentiment_lexicon", "sentiment_modifiers"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(str(landed / f"{name}.parquet"))
    bars = spark.read.parquet(f"{source}/price_bars.parquet")
    (cut,) = arrival_cutoffs(spark, source, 2)
    bars.where(F.col("ingested_at") <= F.lit(cut)).write.parquet(str(landed / "price_bars.parquet"))
    update_feature_matrix(spark, str(landed), str(tmp_path / "state"))
    bars.where(F.col("ingested_at") > F.lit(cut)).write.mode("append").parquet(str(landed / "price_bars.parquet"))
    got = update_feature_matrix(spark, str(landed), str(tmp_path / "state"))
    assert got.count() == feature_matrix(spark, source).count()
