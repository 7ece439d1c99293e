"""Feature-matrix jobs: build, refresh, audit, and the walk-forward calendar and folds.

The feature matrix is a stage table: it is written once into the shared
folder, keyed by a fingerprint of its input files, and every downstream job
scans the stored table instead of recomputing it.  That cuts lineage (a lost
executor re-reads files rather than re-running the feature plan) and lets a
stopped pipeline resume.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.operators import features as ops
from tickerflow.operators import point_in_time
from tickerflow.operators import walk_forward as wf
from tickerflow.operators.cross_section import split_needed
from tickerflow.operators.indicators import with_macd
from tickerflow.plans import inputs
from tickerflow.sources import tables
from tickerflow.sources.stage import input_fingerprint, is_complete, run_folder, write_table

INPUT_TABLES = ("price_bars", "headlines", "sentiment_lexicon", "sentiment_modifiers")


def feature_matrix_job(spark: SparkSession, clean: DataFrame, sentiment: DataFrame, out_path: str) -> DataFrame:
    """Report the sentiment match rate, write the feature matrix at ``out_path``, return it.

    The matrix is range-partitioned and sorted by date on write, so a later
    scan of a date window (a walk-forward fold) reads only the files and
    row groups whose statistics overlap it.  The cross-sectional columns
    use the split plan when some date of ``clean`` is too large for one task.
    """
    ops.report_merge_audit(ops.merge_audit(clean, sentiment).first())
    matrix = ops.feature_matrix(clean, sentiment, split_dates=split_needed(clean))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_table(matrix.repartitionByRange(parts, "date").sortWithinPartitions("date", "ticker"), out_path)
    return spark.read.parquet(out_path)


def stored_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix of ``data_dir`` as a stage table, built on first use."""
    key = input_fingerprint(spark, [tables.table_path(data_dir, t) for t in INPUT_TABLES], "feature_matrix")
    folder = run_folder(spark, "stages", key)
    path = os.path.join(folder, "feature_matrix")
    if not is_complete(spark, path):
        clean_path = os.path.join(folder, "clean_panel")
        # The EMA pass rides on the clean panel's ticker window, so it costs no shuffle here.
        write_table(with_macd(inputs.clean_panel(spark, data_dir)), clean_path)
        sent_path = os.path.join(folder, "daily_sentiment")
        write_table(inputs.macro_sentiment(spark, data_dir), sent_path)
        feature_matrix_job(spark, spark.read.parquet(clean_path), spark.read.parquet(sent_path), path)
    return spark.read.parquet(path)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_feature_matrix(spark, data_dir).select(*ops.FEATURE_MATRIX_COLUMNS)


def refresh_sentiment_job(spark: SparkSession, matrix_path: str, sentiment: DataFrame, out_path: str) -> DataFrame:
    """Refresh the sentiment columns of the matrix stored at ``matrix_path`` into ``out_path``.

    Fails when the sentiment repeats a date or the row count would change.
    When ``out_path`` equals ``matrix_path`` the refreshed rows are first
    checkpointed, so the overwrite never reads the files it replaces.
    """
    stored = spark.read.parquet(matrix_path)
    refreshed = ops.refresh_sentiment(stored, sentiment)
    before, after = stored.count(), refreshed.count()
    if before != after:
        raise ValueError(f"sentiment refresh changed the row count: {before} -> {after}")
    if os.path.normpath(out_path) == os.path.normpath(matrix_path):
        refreshed = refreshed.checkpoint(eager=True)
    write_table(refreshed, out_path)
    return spark.read.parquet(out_path)


def refresh_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "refresh_sentiment")
    path = os.path.join(folder, "feature_matrix")
    write_table(stored_feature_matrix(spark, data_dir), path)
    return refresh_sentiment_job(spark, path, inputs.macro_sentiment(spark, data_dir), path)


def sentiment_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and match rate of the sentiment join; warns when rows changed or few match."""
    audit = ops.merge_audit(inputs.clean_panel(spark, data_dir), inputs.macro_sentiment(spark, data_dir))
    ops.report_merge_audit(audit.first())
    return audit


def spot_check(spark: SparkSession, data_dir: str, ticker: str | None = None, n: int = 3) -> DataFrame:
    """First ``n`` matrix rows (date, close, macro_sentiment) of one ticker, default the smallest."""
    fm = stored_feature_matrix(spark, data_dir).select("ticker", "date", "close", "macro_sentiment")
    if ticker is not None:
        return fm.where(F.col("ticker") == ticker).orderBy("date").limit(n).select("date", "close", "macro_sentiment")
    # The smallest ticker comes from a partial-aggregated minimum (one row),
    # met by an equi-join, so only that ticker's rows reach the date window.
    smallest = fm.agg(F.min("ticker").alias("ticker"))
    rows = fm.join(smallest, "ticker")
    first = rows.withColumn("_rn", F.row_number().over(Window.partitionBy("ticker").orderBy("date"))).where(F.col("_rn") <= n)
    return first.select("date", "close", "macro_sentiment")


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.trading_calendar(stored_feature_matrix(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.walk_forward_folds(trading_calendar(spark, data_dir))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    fm = stored_feature_matrix(spark, data_dir)
    return wf.assign_folds(fm, wf.trading_calendar(fm))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features of every date from what had arrived by its cut-off; returns the stored table."""
    words = tables.sentiment_lexicon(spark, data_dir), tables.sentiment_modifiers(spark, data_dir)
    sentiment = point_in_time.known_sentiment(tables.headlines(spark, data_dir), *words)
    path = os.path.join(run_folder(spark, "point_in_time_features"), "features")
    write_table(point_in_time.point_in_time_features(tables.price_bars(spark, data_dir), sentiment), path)
    return spark.read.parquet(path)
