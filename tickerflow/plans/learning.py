"""Walk-forward learning jobs: fit per fold, predict out of sample, evaluate.

The walk-forward stage stores, under one folder keyed by its inputs and
settings: a saved forest per fold, the per-fold model table, the importances
and the predictions.  The driver collects only the fold bounds (one row per
60 trading dates) and the trees; every fit and every prediction is a
distributed job over the stored, date-sorted feature matrix.  A stopped run reloads the
forests it already saved and fits only the rest.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow import FEATURES
from tickerflow.operators import drift
from tickerflow.operators import evaluation as ev
from tickerflow.operators import forest
from tickerflow.operators import portfolio
from tickerflow.operators import walk_forward as wf
from tickerflow.operators.features import FEATURE_MATRIX_COLUMNS, complete_rows, feature_rows
from tickerflow.operators.indicators import with_macd
from tickerflow.plans import inputs
from tickerflow.plans.features import stored_feature_matrix
from tickerflow.sources.stage import fingerprint, is_complete, run_folder, write_table

log = logging.getLogger(__name__)

NEWS_FEATURES = ("macro_sentiment", "macro_news_volume", "macro_sentiment_3d", "sentiment_x_vol", "sentiment_x_zscore", "sentiment_x_sma")


def walk_forward_stage(
    spark: SparkSession, matrix: DataFrame, folder: str, settings: wf.ForestSettings = wf.ForestSettings(), features=FEATURES
) -> dict[str, str]:
    """Fit, save and apply one forest per fold; returns the paths of the stored tables."""
    paths = {name: os.path.join(folder, name) for name in ("models", "importances", "predictions", "forests")}
    if is_complete(spark, paths["predictions"]):
        return paths
    folds = wf.walk_forward_folds(wf.trading_calendar(matrix)).orderBy("fold").collect()
    results = wf.fit_folds(spark, matrix, folds, paths["forests"], settings, features)
    write_table(wf.models_frame(spark, results, settings), paths["models"])
    write_table(wf.importances_frame(spark, results, features), paths["importances"])
    if not folds:
        return paths
    write_table(wf.predict_folds(matrix, folds, results, features), paths["predictions"])
    return paths


def walk_forward(spark: SparkSession, data_dir: str, settings: wf.ForestSettings = wf.ForestSettings(), features=FEATURES) -> dict[str, str]:
    """The walk-forward stage over the stored feature matrix of ``data_dir``."""
    matrix = stored_feature_matrix(spark, data_dir)
    key = fingerprint(matrix.inputFiles(), settings, features)
    return walk_forward_stage(spark, matrix, run_folder(spark, "walk_forward", key), settings, features)


def _read(spark: SparkSession, data_dir: str, name: str, features=FEATURES) -> DataFrame:
    path = walk_forward(spark, data_dir, features=features)[name]
    if name == "predictions" and not is_complete(spark, path):
        raise ValueError("no walk-forward folds: the trading calendar needs more than 504 dates")
    return spark.read.parquet(path)


def walk_forward_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "models").orderBy("fold")


def walk_forward_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "predictions").select(*FEATURE_MATRIX_COLUMNS, "prediction")


def fold_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "importances")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.top_features(fold_importances(spark, data_dir))


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily rank IC, hit rate and verdict of the learned predictions; logs the top features."""
    summary = ev.ic_summary(ev.daily_ic(walk_forward_predictions(spark, data_dir)))
    for row in top_features(spark, data_dir).collect():
        log.info("top feature %d: %s %.4f", row["rank"], row["feature"], row["importance"])
    return summary


def ic_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.ic_by_fold(_read(spark, data_dir, "predictions"))


def rolling_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill of the learned predictions over the latest 60 dates, to see it decay inside and between folds."""
    return ev.rolling_ic(_read(spark, data_dir, "predictions"))


def feature_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.feature_ic(stored_feature_matrix(spark, data_dir))



def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature moved between the training and test window of each fold."""
    matrix = stored_feature_matrix(spark, data_dir)
    return drift.feature_drift(matrix, wf.fold_roles(wf.trading_calendar(matrix)))


def next_day_picks(spark: SparkSession, data_dir: str, settings: wf.ForestSettings = wf.ForestSettings(), top_n: int = 5) -> DataFrame:
    """Rank the latest date's tickers for the coming day by a forest fitted to the newest history, with weights.

    The latest rows have no next-day return yet, so they are scored but never trained on.
    """
    folder = run_folder(spark, "next_day_picks")
    write_table(with_macd(inputs.clean_panel(spark, data_dir)), os.path.join(folder, "clean_panel"))
    clean = spark.read.parquet(os.path.join(folder, "clean_panel"))
    news_until = str(clean.agg(F.max("date")).first()[0])
    write_table(feature_rows(clean, inputs.macro_sentiment(spark, data_dir, end=news_until)), os.path.join(folder, "rows"))
    rows = spark.read.parquet(os.path.join(folder, "rows"))
    live = rows.dropna(subset=[c for c in FEATURE_MATRIX_COLUMNS if c not in ("target_fwd_return", "target")])
    latest = live.agg(F.max("date")).first()[0]
    matrix = complete_rows(rows)
    train = wf.rows_between(matrix, *wf.latest_window(wf.trading_calendar(matrix), latest)).withColumn("forest", F.lit(0))
    today = live.where(F.col("date") == F.lit(latest)).withColumn("forest", F.lit(0))
    scored = forest.predict(today, forest.fit_forests(train, settings, FEATURES), FEATURES)
    picks = portfolio.inverse_vol_weights(portfolio.top_picks(scored, top_n))
    columns = ("ticker", "date", "macro_sentiment", "volatility_14d", "prediction", "daily_rank", "is_top_pick", "position")
    write_table(picks.select(*columns), os.path.join(folder, "picks"))
    return spark.read.parquet(os.path.join(folder, "picks"))


def walk_forward_baseline_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rank IC of each feature by itself in the test windows; logs its mean beside the forests'."""
    matrix = stored_feature_matrix(spark, data_dir)
    path = os.path.join(run_folder(spark, "walk_forward_baseline_ic"), "ic")
    write_table(ev.baseline_ic(matrix, wf.fold_roles(wf.trading_calendar(matrix))), path)
    daily = spark.read.parquet(path)
    log.info("mean rank IC of the forests: %s", ev.ic_summary(ev.daily_ic(_read(spark, data_dir, "predictions"))).first()["mean_ic"])
    for row in daily.groupBy("feature").agg(F.avg("ic").alias("ic")).orderBy(F.desc("ic")).collect():
        log.info("mean rank IC of %s: %.4f", row["feature"], row["ic"])
    return daily


def sentiment_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether news helps: per fold, the forests' rank IC with all features and without those built from news."""
    without = tuple(f for f in FEATURES if f not in NEWS_FEATURES)
    both = [_read(spark, data_dir, "predictions", features) for features in (FEATURES, without)]
    for name, predictions in zip(("all features", "no news"), both):
        log.info("mean rank IC with %s: %s", name, ev.ic_summary(ev.daily_ic(predictions)).first()["mean_ic"])
    return ev.ic_gain(*both)
