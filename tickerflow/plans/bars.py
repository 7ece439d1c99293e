"""Bar-feed jobs: ingest, clean, upsert, and load-validation reports."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import bars as ops
from tickerflow.operators import history, quality
from tickerflow.operators import total_return as adjusted
from tickerflow.operators.upsert import merge_bars, read_current_bars
from tickerflow.plans import inputs
from tickerflow.sources import tables
from tickerflow.sources.stage import run_folder, write_table

log = logging.getLogger(__name__)


def ingest_bars_job(
    spark: SparkSession, data_dir: str, out_dir: str, start="2020-01-01", end="2025-01-01"
) -> DataFrame:
    """Load landed bars for the universe and [start, end) into ``out_dir``.

    Writes ``raw_panel`` (one current row per ticker and day) and
    ``quarantine`` (rows with an unknown ticker or unreadable date, with the
    reason) and returns the stored raw panel.
    """
    kept, quarantined = ops.restrict_bars(tables.price_bars(spark, data_dir), tables.universe(spark, data_dir), start, end)
    raw_path = os.path.join(out_dir, "raw_panel")
    write_table(ops.raw_panel(kept), raw_path)
    write_table(quarantined, os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(raw_path)


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_bars_job(spark, data_dir, run_folder(spark, "ingest_bars"))


def clean_panel_job(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the clean panel table at ``out_path`` and return it."""
    write_table(inputs.clean_panel(spark, data_dir), out_path)
    return spark.read.parquet(out_path)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_panel_job(spark, data_dir, os.path.join(run_folder(spark, "clean_panel"), "clean_panel"))


def upsert_bars_job(spark: SparkSession, data_dir: str, target_path: str) -> DataFrame:
    """Merge the whole feed into the current-bars table at ``target_path`` and return it."""
    merge_bars(spark, target_path, tables.price_bars(spark, data_dir))
    return read_current_bars(spark, target_path)


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_bars_job(spark, data_dir, os.path.join(run_folder(spark, "upsert_bars"), "current_bars"))


def panel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.panel_quality_report(tables.price_bars(spark, data_dir), tables.universe(spark, data_dir))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.universe_coverage(tables.price_bars(spark, data_dir), tables.universe(spark, data_dir))


def bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each delivered bar with the time it was current."""
    path = run_folder(spark, "bar_history")
    history.merge_history(spark, path, tables.price_bars(spark, data_dir))
    return history.bar_history(spark, path)


def total_return_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean panel's closes adjusted for dividends, with total returns; returns the stored table."""
    path = os.path.join(run_folder(spark, "total_return_panel"), "panel")
    write_table(adjusted.total_return_panel(inputs.clean_panel(spark, data_dir), tables.read_table(spark, data_dir, "corporate_actions")), path)
    return spark.read.parquet(path)
