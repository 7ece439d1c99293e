"""Walk-forward learning: trading calendar, folds, fold assignment, forests, predictions.

The calendar is one row per feature-matrix date (bounded by the calendar,
about 252 rows a year), so the fold arithmetic runs on it with unpartitioned
windows.  Fold membership is derived arithmetically per date, not by a range
join: a date at position p is in the test window of fold (p - 504) div 60 and
in the training windows of folds ceil((p - 502) / 60) .. floor(p / 60).  The
matrix then meets that small per-date table in one equi-join.

Each fold fits a fresh random forest on its training rows; the forests of
many folds grow together, level by level (see ``forest``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow import FEATURES
from tickerflow.operators import forest
from tickerflow.sources.stage import list_folders

TRAIN_SIZE = 504
STEP = 60


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest settings; the defaults are the research pipeline's."""

    num_trees: int = 300
    max_depth: int = 8
    min_instances_per_node: int = 20
    feature_subset_strategy: str = "sqrt"
    seed: int = 42


def trading_calendar(matrix: DataFrame) -> DataFrame:
    """Distinct matrix dates with their 0-based position."""
    dates = matrix.select("date").distinct()
    return dates.withColumn("date_idx", (F.row_number().over(Window.orderBy("date")) - 1).cast("int"))


def _calendar_with_size(calendar: DataFrame) -> DataFrame:
    return calendar.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy()))


def walk_forward_folds(calendar: DataFrame, train_size: int = TRAIN_SIZE, step: int = STEP) -> DataFrame:
    """One row per fold: fold, train_start, train_end, test_start, test_end.

    Fold k starts testing at position i = train_size + k*step (while i < n),
    trains on positions [i - train_size, i - 2] (one date skipped) and tests on
    [i, min(i + step - 1, n - 1)].
    """
    w = Window.orderBy("date_idx")
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cal = calendar.select(
        "date",
        "date_idx",
        F.lag("date", train_size).over(w).alias("train_start"),
        F.lag("date", 2).over(w).alias("train_end"),
        F.coalesce(F.lead("date", step - 1).over(w), F.max("date").over(everything)).alias("test_end"),
    )
    starts = cal.where((F.col("date_idx") >= train_size) & (((F.col("date_idx") - train_size) % step) == 0))
    return starts.select(
        ((F.col("date_idx") - train_size) / step).cast("int").alias("fold"),
        "train_start",
        "train_end",
        F.col("date").alias("test_start"),
        "test_end",
    )


def fold_roles(calendar: DataFrame, train_size: int = TRAIN_SIZE, step: int = STEP) -> DataFrame:
    """Per calendar date, every (fold, role) whose window holds it: at most one test and
    about train_size/step training folds per date."""
    cal = _calendar_with_size(calendar)
    p, n = F.col("date_idx"), F.col("n")
    n_folds = F.when(n > train_size, F.ceil((n - train_size) / step)).otherwise(F.lit(0))
    test_fold = F.when(p >= train_size, F.floor((p - train_size) / step))
    lo = F.greatest(F.ceil((p - (train_size - 2)) / step), F.lit(0))
    hi = F.least(F.floor(p / step), n_folds - 1)
    train = F.when(hi >= lo, F.transform(F.sequence(lo, hi), lambda f: F.struct(f.alias("fold"), F.lit("train").alias("role"))))
    test = F.when(
        test_fold.isNotNull() & (test_fold < n_folds),
        F.array(F.struct(test_fold.alias("fold"), F.lit("test").alias("role"))),
    )
    both = F.concat(F.coalesce(train, F.array()), F.coalesce(test, F.array()))
    roles = cal.select("date", F.explode(both).alias("r"))
    return roles.select("date", F.col("r.fold").cast("int").alias("fold"), F.col("r.role").alias("role"))


def assign_folds(matrix: DataFrame, calendar: DataFrame) -> DataFrame:
    """(ticker, date, fold, role) for every matrix row and fold window holding its date."""
    return matrix.select("ticker", "date").join(fold_roles(calendar), "date").select("ticker", "date", "fold", "role")


# ------------------------------------------------------------------ forests

# Columns that are never model inputs: keys, prices, volume, returns and targets.
NOT_FEATURES = ("date", "ticker", "close", "high", "low", "open", "volume", "target", "target_fwd_return", "log_return")


def feature_columns(matrix: DataFrame, exclude=NOT_FEATURES) -> list[str]:
    """Every matrix column outside the deny-list, in column order.

    Note that any extra vendor column would become a feature this way; the
    fitting functions therefore default to the explicit sixteen ``FEATURES``.
    """
    return [c for c in matrix.columns if c not in set(exclude)]


def rows_between(matrix: DataFrame, start, end) -> DataFrame:
    return matrix.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))


@dataclass
class FoldResult:
    fold: int
    train_rows: int
    test_rows: int
    model_path: str
    importances: list[float]


def in_windows(table: DataFrame, folds: list, window: str) -> DataFrame:
    """The rows of ``table`` dated in each fold's ``window`` (train or test), with the fold as ``forest``."""
    own = (F.when(F.col("date").between(F.lit(f[f"{window}_start"]), F.lit(f[f"{window}_end"])), F.lit(int(f["fold"]))) for f in folds)
    return table.select("*", F.explode(F.array_compact(F.array(*own))).alias("forest"))


def latest_window(calendar: DataFrame, before, train_size: int = TRAIN_SIZE):
    """(train_start, train_end) for predictions on the date ``before``: the newest dates earlier than it.

    As in every fold, the date just before the predicted one is left out.  Raises without enough dates.
    """
    newest = calendar.where(F.col("date") < F.lit(before)).orderBy(F.desc("date")).limit(train_size).collect()
    if len(newest) < train_size:
        raise ValueError(f"a final fit needs {train_size} trading dates before {before}; there are {len(newest)}")
    return newest[-1]["date"], newest[1]["date"]


def fit_folds(
    spark: SparkSession,
    matrix: DataFrame,
    folds: list,
    model_dir: str,
    settings: ForestSettings = ForestSettings(),
    features=FEATURES,
    at_once: int = 24,
) -> list[FoldResult]:
    """Fit and save one forest per fold; returns counts and importances in fold order.

    ``folds`` are collected fold rows (bounded by the calendar / step).  The
    matrix should already be a stored table.  The forests of ``at_once`` folds
    grow together and are then saved.  Folds whose forest is already saved are
    loaded instead of refitted, so a stopped run resumes.
    """
    if not folds:
        return []
    paths = {int(f["fold"]): os.path.join(model_dir, f"fold={f['fold']}") for f in folds}
    saved = list_folders(spark, model_dir)
    missing = [f for f in folds if f"fold={f['fold']}" not in saved]
    for i in range(0, len(missing), at_once):
        forest.save(spark, forest.fit_forests(in_windows(matrix, missing[i : i + at_once], "train"), settings, features), model_dir)
    forests = forest.load(spark, model_dir)
    dates = matrix.groupBy("date").agg(F.count("*").alias("n"))
    rows = {w: {r["forest"]: r["n"] for r in in_windows(dates, folds, w).groupBy("forest").agg(F.sum("n").alias("n")).collect()} for w in ("train", "test")}
    return [FoldResult(k, rows["train"].get(k, 0), rows["test"].get(k, 0), path, forests[k].importance.tolist()) for k, path in paths.items()]


def predict_folds(matrix: DataFrame, folds: list, results: list[FoldResult], features=FEATURES) -> DataFrame:
    """Score each fold's test rows with its own model, so that each test row is there once.

    Output: the matrix columns, ``prediction`` and the test ``fold``.
    """
    if not folds:
        raise ValueError("no walk-forward folds: the calendar needs more than 504 dates")
    forests = forest.load(matrix.sparkSession, os.path.dirname(results[0].model_path))
    scored = forest.predict(in_windows(matrix, folds, "test"), forests, features)
    return scored.select(*matrix.columns, "prediction", F.col("forest").alias("fold"))


IMPORTANCE_SCHEMA = T.StructType(
    [
        T.StructField("fold", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
    ]
)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("fold", T.IntegerType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
    ]
)


def importances_frame(spark: SparkSession, results: list[FoldResult], features=FEATURES) -> DataFrame:
    """(fold, feature, importance): 16 rows per fold, built from the fitted models' vectors."""
    rows = [(r.fold, name, float(v)) for r in results for name, v in zip(features, r.importances)]
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)


def models_frame(spark: SparkSession, results: list[FoldResult], settings: ForestSettings) -> DataFrame:
    rows = [(r.fold, r.train_rows, r.test_rows, settings.num_trees, settings.max_depth) for r in results]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def top_features(importances: DataFrame, k: int = 5) -> DataFrame:
    """Features by mean importance over folds, ties by name; ranks 1..k."""
    mean = importances.groupBy("feature").agg(F.avg("importance").alias("importance"))
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (
        mean.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "feature", "importance")
    )
