"""Operators across tickers on one date.

Two plans compute the same values:

* Windows partitioned by date (the default).  In the feature matrix the rank
  and the z-score share one shuffle by date, and a date's rows (one per
  listed ticker) are sorted in one task.
* A split plan for dates too large for one task (``split=True``).  The
  z-score takes its date statistics from a partial aggregate joined back by
  date; the rank numbers distinct values in range partitions of
  (date, value), so a large date spreads over many tasks and a value shared
  by many rows is collapsed before any shuffle.

``split_needed`` measures the largest date so a job can pick the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.columns import average_rank, safe_div
from tickerflow.sources.stage import ensure_checkpoint_dir

# Rows of one date above which the split plan is used: a larger date would be
# sorted, or held in one window frame, by a single task.
HOT_DATE_ROWS = 2_000_000


def split_needed(panel: DataFrame, limit: int = HOT_DATE_ROWS, keys=("date",)) -> bool:
    """True when some date (some ``keys`` group) holds more than ``limit`` rows.

    One partial-aggregated count per group, then its maximum.
    """
    largest = panel.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    return largest is not None and largest > limit


def split_average_rank(df: DataFrame, x: str, group: list[str], out: str, count_out: str, parts: int | None = None) -> DataFrame:
    """``df`` plus ``out``, the average-tie rank of ``x`` within ``group`` (NULL for NULL x),
    and ``count_out``, the group's count of non-null x; equal to ``average_rank``.

    Distinct (group, x) values carry their tie counts, so a value repeated by
    many rows is one row from here on.  Range partitioning on (group, x)
    cuts a large group into ordered pieces; each piece numbers its values by
    a window over (piece, group), and a small table of per-piece group totals
    (at most pieces + groups rows) turns piece positions into group positions.
    The ranks join back to the rows on (group, x).  The numbered pieces are
    checkpointed into the shared folder (one eager job over the distinct
    values), which also cuts their lineage.
    """
    keys = [*group, x]
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = df.where(F.col(x).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    # The piece id is a partition number, so it is fixed once by an eager
    # checkpoint: both uses below must see the same range bounds.
    ensure_checkpoint_dir(df.sparkSession)
    pieces = values.repartitionByRange(parts, *keys).withColumn("_piece", F.spark_partition_id()).checkpoint(eager=True)
    before = F.sum("_c").over(Window.partitionBy("_piece", *group).orderBy(x).rowsBetween(Window.unboundedPreceding, -1))
    local = pieces.withColumn("_before", F.coalesce(before, F.lit(0)))
    totals = pieces.groupBy("_piece", *group).agg(F.sum("_c").alias("_t"))
    earlier = F.sum("_t").over(Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        "_piece", *group, F.coalesce(earlier, F.lit(0)).alias("_off"), F.sum("_t").over(Window.partitionBy(*group)).alias(count_out)
    )
    ranks = local.join(offsets, ["_piece", *group]).select(
        *keys, (F.col("_off") + F.col("_before") + (F.col("_c") + 1) / 2.0).alias(out), count_out
    )
    return df.join(ranks, keys, "left").select(*df.columns, out, count_out)


def with_rank_target(panel: DataFrame, source: str = "target_fwd_return", out: str = "target", split: bool = False) -> DataFrame:
    """Average-tie rank of ``source`` over the date's non-null count, minus 0.5: (-0.5, 0.5]."""
    if split:
        ranked = split_average_rank(panel, source, ["date"], "_rank", "_n")
        return ranked.withColumn(out, F.col("_rank") / F.col("_n") - 0.5).drop("_rank", "_n")
    c = F.count(source).over(Window.partitionBy("date"))
    return panel.withColumn(out, average_rank(source, ["date"]) / c - 0.5)


def _z(x: Column, m: Column, sd: Column, n: Column) -> Column:
    return F.when(n >= 2, safe_div(x - m, sd))


def with_cross_sectional_z(panel: DataFrame, source: str = "log_return", out: str = "cross_sectional_z", split: bool = False) -> DataFrame:
    """(x - date mean) / date sample deviation; NULL for fewer than two returns or no spread."""
    if split:
        stats = panel.groupBy("date").agg(
            F.avg(source).alias("_m"), F.stddev_samp(source).alias("_sd"), F.count(source).alias("_n")
        )
        joined = panel.join(stats, "date", "left").select(*panel.columns, "_m", "_sd", "_n")
        return joined.withColumn(out, _z(F.col(source), F.col("_m"), F.col("_sd"), F.col("_n"))).drop("_m", "_sd", "_n")
    w = Window.partitionBy("date")
    z = _z(F.col(source), F.avg(source).over(w), F.stddev_samp(source).over(w), F.count(source).over(w))
    return panel.withColumn(out, z)
