"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB cross-check."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("price_bars", "corporate_actions", "headlines", "story_tickers", "universe", "sentiment_lexicon", "sentiment_modifiers")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tickerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickerflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(root: str, name: str) -> str:
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables of ``folder`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date()
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[list(columns)].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, keys, rel=1e-6, abs_tol=1e-9):
    """Same column names, same rows (matched by ``keys``), numbers within tolerance."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    key_idx = [cols.index(k) for k in keys]
    g = sorted(rows_of(got, cols), key=lambda r: _sort_key([r[i] for i in key_idx]))
    e = sorted(rows_of(expected, cols), key=lambda r: _sort_key([r[i] for i in key_idx]))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for gr, er in zip(g, e):
        for c, a, b in zip(cols, gr, er):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, gr, er)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, a, b, gr, er)
            else:
                assert a == b, (c, a, b, gr, er)
