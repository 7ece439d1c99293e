"""Intermediate tables of the corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tickerflow.sources.stage import remove_folder, run_folder, shared_folder

#: Where each stored table lies.
_paths: WeakKeyDictionary = WeakKeyDictionary()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and read it back.

    Later steps then start from files that outlive a lost executor, and a plan that uses the
    result several times computes it once.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing reads it any more."""
    remove_folder(table.sparkSession, _paths.pop(table))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
