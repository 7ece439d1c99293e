"""How far a feature's distribution moved between a fold's training and test window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow import FEATURES
from tickerflow.sources.stage import ensure_checkpoint_dir


def feature_drift(matrix: DataFrame, roles: DataFrame, features=FEATURES) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic of each feature in each fold: fold, feature, train_rows, test_rows, ks.

    ``roles`` has the (date, fold, role) of ``fold_roles``.  ``ks`` is the greatest difference between
    the shares of training and of test values up to any value, exact over all rows.  Equal values of a
    date are counted before they are sorted.  Values are sorted once for all folds, in ranges of
    (feature, value) with a partition each; a range adds up its counts for every fold, starting from
    the totals of the ranges before it.  A fold without rows on one side gives no row.
    """
    ensure_checkpoint_dir(matrix.sparkSession)
    features = list(features)
    # Adding 0.0 turns -0.0 into 0.0.
    values = F.array(*(F.struct(F.lit(i).alias("feature"), (F.col(c).cast("double") + 0.0).alias("v")) for i, c in enumerate(features)))
    day = F.unix_date("date").alias("day")
    counts = matrix.select(day, F.inline(values)).groupBy("feature", "v", "day").agg(F.count("*").alias("n"))
    # The ranges are fixed once, since both their totals and their rows are used.
    parts = int(matrix.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = counts.repartitionByRange(parts, "feature", "v").sortWithinPartitions("feature", "v")
    pieces = ranges.withColumn("piece", F.spark_partition_id()).checkpoint(eager=True)

    # Both are bounded by the calendar: the windows of each date, and the totals of each range and fold.
    windows = roles.select(day, "fold", (F.col("role") == "test").cast("int").alias("side"))
    by_day = pieces.groupBy("feature", "piece", "day").agg(F.sum("n").alias("n"))
    totals = by_day.join(windows, "day").groupBy("feature", "piece", "fold", "side").agg(F.sum("n").alias("n")).collect()
    windows = windows.collect()
    folds = sorted({w["fold"] for w in windows})
    place = {fold: i for i, fold in enumerate(folds)}
    in_range = np.zeros((len(features), parts, 2, len(folds)), np.int64)
    for t in totals:
        in_range[t["feature"], t["piece"], t["side"], place[t["fold"]]] = t["n"]
    first = min((w["day"] for w in windows), default=0)
    # Days before and after all windows share the first and the last row.
    member = np.zeros((max((w["day"] for w in windows), default=0) - first + 3, 2, len(folds)), np.int64)
    for w in windows:
        member[w["day"] - first + 1, w["side"], place[w["fold"]]] = 1
    found = pieces.select("piece", "feature", "v", "day", "n").mapInArrow(
        _differences(features, np.array(folds, np.int32), in_range, member, first), "fold int, feature string, train_rows long, test_rows long, ks double"
    )
    return found.groupBy("fold", "feature", "train_rows", "test_rows").agg(F.max("ks").alias("ks"))


def _differences(features: list[str], folds: np.ndarray, in_range: np.ndarray, member: np.ndarray, first: int):
    """The greatest difference of each fold's shares among the sorted values of each batch."""
    before, rows = np.cumsum(in_range, axis=1) - in_range, in_range.sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature = last = below = None
        for batch in batches:
            piece, which, v, day, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            # Compared as bits, so that NaN equals NaN.
            v = v.view(np.int64)
            for f in np.unique(which).tolist():
                own = which == f
                if f != feature:
                    feature, last, below = f, None, before[f, piece[0]]
                here = member[np.clip(day[own] - first + 1, 0, len(member) - 1)] * n[own, None, None]
                up_to = below + np.cumsum(here, axis=0)
                new = np.append(last is None or v[own][0] != last, v[own][1:] != v[own][:-1])
                both = (rows[f] > 0).all(axis=0)
                # The shares up to a value are those before the next one; after the last value both are 1.
                share = (up_to - here)[new][..., both] / rows[f][:, both]
                ks = np.abs(share[:, 0] - share[:, 1]).max(axis=0, initial=0.0)
                last, below = v[own][-1], up_to[-1]
                columns = [folds[both], np.full(len(ks), features[f], object), *rows[f][:, both], ks]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.float64()))],
                    names=["fold", "feature", "train_rows", "test_rows", "ks"],
                )

    return run
