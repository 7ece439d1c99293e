"""The feature matrix: clean panel + daily sentiment -> returns, target, sixteen features.

Plan shape (see ``explain``): the panel is shuffled by ticker once for the
fills, the EMA pass and every time window; once by date for the rank target
and the z-score; the daily sentiment table (one row per date, bounded by the
calendar) is then joined on date, where adaptive execution broadcasts it by
its runtime size or falls back to a sort-merge join on the already
date-partitioned panel.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow import FEATURES
from tickerflow.operators.cross_section import with_cross_sectional_z, with_rank_target
from tickerflow.operators.indicators import with_time_series_features

log = logging.getLogger(__name__)

SENTIMENT_COLUMNS = ("macro_sentiment", "macro_news_volume", "macro_sentiment_3d")
FEATURE_MATRIX_COLUMNS = (
    "ticker",
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    *SENTIMENT_COLUMNS,
    "log_return",
    "target_fwd_return",
    "target",
    *[f for f in FEATURES if f not in SENTIMENT_COLUMNS],
)
MATCH_RATE_WARNING = 80.0


def join_sentiment(panel: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join on the exact date; adds the three sentiment columns (NULL when unmatched)."""
    return panel.join(sentiment.select("date", *SENTIMENT_COLUMNS), "date", "left")


def fill_neutral_sentiment(panel: DataFrame) -> DataFrame:
    """Unmatched dates carry neutral sentiment: 0 for all three columns."""
    return panel.withColumns(
        {
            "macro_sentiment": F.coalesce("macro_sentiment", F.lit(0.0)),
            "macro_news_volume": F.coalesce("macro_news_volume", F.lit(0).cast("bigint")),
            "macro_sentiment_3d": F.coalesce("macro_sentiment_3d", F.lit(0.0)),
        }
    )


def with_interactions(panel: DataFrame) -> DataFrame:
    return panel.withColumns(
        {
            "sentiment_x_vol": F.col("macro_sentiment") * F.col("volatility_14d"),
            "sentiment_x_zscore": F.col("macro_sentiment") * F.col("cross_sectional_z"),
            "sentiment_x_sma": F.col("macro_sentiment") * F.col("price_to_sma_20"),
        }
    )


def feature_rows(clean: DataFrame, sentiment: DataFrame, split_dates: bool = False) -> DataFrame:
    """Every clean-panel row with all 26 columns plus ``_matched`` (sentiment found), before the drop.

    ``split_dates`` picks the cross-sectional plan for dates too large for one task.
    """
    ts = with_time_series_features(clean)
    xs = with_cross_sectional_z(with_rank_target(ts, split=split_dates), split=split_dates)
    sent = sentiment.select("date", *SENTIMENT_COLUMNS).withColumn("_matched", F.lit(True))
    joined = xs.join(sent, "date", "left")
    out = fill_neutral_sentiment(joined).transform(with_interactions)
    return out.select(*FEATURE_MATRIX_COLUMNS, F.coalesce("_matched", F.lit(False)).alias("_matched"))


def complete_rows(rows: DataFrame) -> DataFrame:
    """Keep rows without a NULL in any of the 26 columns."""
    return rows.dropna(subset=list(FEATURE_MATRIX_COLUMNS)).select(*FEATURE_MATRIX_COLUMNS)


def feature_matrix(clean: DataFrame, sentiment: DataFrame, split_dates: bool = False) -> DataFrame:
    return complete_rows(feature_rows(clean, sentiment, split_dates))


# -------------------------------------------------------------- join audits

def merge_audit(panel: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Row counts and match rate of the date join of a panel to daily sentiment (one row).

    rows_after is computed without performing the join: per date, panel rows
    times max(sentiment rows, 1), summed.  Both sides are aggregated by date
    first, so the audit costs two partial aggregations and a join of two
    per-date tables.
    """
    p = panel.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    s = sentiment.groupBy("date").agg(F.count(F.lit(1)).alias("m"))
    j = p.join(s, "date", "left")
    m = F.coalesce(F.col("m"), F.lit(0))
    agg = j.agg(
        F.sum("n").alias("rows_before"),
        F.sum(F.col("n") * F.greatest(m, F.lit(1))).alias("rows_after"),
        F.sum(F.when(m == 0, F.col("n")).otherwise(F.lit(0))).alias("unmatched_rows"),
    )
    agg = agg.select(
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        F.coalesce("unmatched_rows", F.lit(0)).cast("bigint").alias("unmatched_rows"),
    )
    rate = 100.0 - F.try_divide(100.0 * F.col("unmatched_rows"), F.col("rows_after"))
    return agg.select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") == F.col("rows_after")).alias("stable"),
        "unmatched_rows",
        rate.alias("match_rate"),
        (rate < MATCH_RATE_WARNING).alias("low_coverage"),
    )


def report_merge_audit(audit_row) -> None:
    """Warn when the join changed the row count or coverage is under 80%."""
    if not audit_row["stable"]:
        warnings.warn(
            f"sentiment join changed the row count: {audit_row['rows_before']} -> {audit_row['rows_after']};"
            " the sentiment table repeats a date",
            stacklevel=2,
        )
    rate = audit_row["match_rate"]
    if rate is not None and rate < MATCH_RATE_WARNING:
        warnings.warn(f"low sentiment match rate: {rate:.2f}% of panel rows", stacklevel=2)
    log.info("sentiment match rate %s%%", rate)


def check_unique_dates(sentiment: DataFrame) -> None:
    """Fail when the daily sentiment table repeats a date (a join would repeat panel rows)."""
    dup = sentiment.groupBy("date").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"daily sentiment repeats date {dup[0]['date']}")


def refresh_sentiment(matrix: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Replace the three sentiment columns of a stored matrix; everything else untouched.

    Interaction columns are kept as stored.  Raises when the sentiment side
    repeats a date, so the join can never multiply rows.
    """
    check_unique_dates(sentiment)
    base = matrix.drop(*SENTIMENT_COLUMNS)
    return fill_neutral_sentiment(join_sentiment(base, sentiment)).select(*FEATURE_MATRIX_COLUMNS)
