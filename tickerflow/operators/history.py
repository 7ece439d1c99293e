"""Every version of each bar with the time it was current, so that past states can be restored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.operators.bars import RAW_PANEL_COLUMNS
from tickerflow.operators.upsert import STORED_COLUMNS, STORED_SCHEMA, VALUE_COLUMNS, delivery_rows
from tickerflow.sources.store import Store


def merge_history(spark: SparkSession, path: str, deliveries: DataFrame) -> None:
    """Add ``deliveries`` (price_bars rows) to the history at ``path``, in one step.

    Every delivery is kept, also one that changes nothing now: an older one that lands later may come
    between it and the version before.  Order, batching and repetition of merges don't matter.
    """
    batch = delivery_rows(deliveries).withColumn("month", F.date_format("date", "yyyyMM").cast("int")).select(*STORED_COLUMNS)
    store = Store(spark, path)
    months = [r["month"] for r in batch.select("month").distinct().collect()]
    if months:
        rows = store.read("deliveries", STORED_SCHEMA, months).unionByName(batch)
        last = F.max(F.struct("date_text", *VALUE_COLUMNS)).alias("last")
        merged = rows.groupBy("ticker", "date", "ingested_at", "month").agg(last).select("ticker", "date", "ingested_at", "month", "last.*")
        store.write("deliveries", merged.select(*STORED_COLUMNS), "month", months)
    store.commit()


def bar_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per version: ticker, date, version (from 1), the values, valid_from and valid_to (NULL for the current one)."""
    rows = Store(spark, path).read("deliveries", STORED_SCHEMA)
    own = Window.partitionBy("ticker", "date").orderBy("ingested_at")
    # Adding 0.0 turns -0.0 into 0.0, which is equal to it.
    values = F.struct(*((F.col(c) + F.lit(0).cast(STORED_SCHEMA[c].dataType)).alias(c) for c in VALUE_COLUMNS))
    rows = rows.withColumn("values", values).withColumns({"first": F.row_number().over(own) == 1, "before": F.lag("values").over(own)})
    opened = rows.where(F.col("first") | ~F.col("values").eqNullSafe(F.col("before")))
    return opened.select(
        "ticker", "date", F.row_number().over(own).cast("int").alias("version"), *VALUE_COLUMNS, F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(own).alias("valid_to")
    )


def bars_as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The bars that were current at ``time``; ``ingested_at`` is when their values first came."""
    at = F.lit(time)
    current = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return current.withColumnRenamed("valid_from", "ingested_at").select(*RAW_PANEL_COLUMNS)
