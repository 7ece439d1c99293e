"""Hand-computed cases for the operators, on small frames built here.

Prices, volumes, scores and headlines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerflow.functions.columns import average_rank, full_frame, leading_day, rank_correlation
from tickerflow.operators import bars, cross_section, drift, features, indicators, news, portfolio, total_return
from tickerflow.operators import walk_forward as wf
from tickerflow.plans.portfolio import quintile_report
from tickerflow.sources import stage
from tickerflow.sources.tables import PRICE_BARS

D0 = dt.date(2024, 1, 1)


def days(n, start=D0):
    return [start + dt.timedelta(days=i) for i in range(n)]


def bar_rows(ticker, closes, volumes=None, start=D0):
    volumes = volumes or [100] * len(closes)
    ts = dt.datetime(2024, 6, 1)
    return [
        (ticker, d.isoformat(), c, c, c, c, None, v, ts)
        for d, c, v in zip(days(len(closes), start), closes, volumes)
    ]


def panel(spark, rows):
    """A clean-panel frame from (ticker, date, close, volume) rows."""
    return spark.createDataFrame(rows, "ticker string, date date, close double, volume bigint").withColumns(
        {"open": F.col("close"), "high": F.col("close"), "low": F.col("close")}
    )


def col_by_date(df, col, ticker="A"):
    return [r[col] for r in df.where(F.col("ticker") == ticker).orderBy("date").collect()]


def close_all(a, b, tol=1e-6):
    assert len(a) == len(b), (a, b)
    for x, y in zip(a, b):
        if x is None or y is None:
            assert x is None and y is None, (a, b)
        else:
            assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (a, b)


# ------------------------------------------------------------------ bars

def test_bar_day_keeps_the_local_date(spark):
    df = spark.createDataFrame([("2024-01-02 23:30:00-05:00",), ("2024-01-02T00:00:00",), ("2024-02-30",), ("x",)], "d string")
    got = [r[0] for r in df.select(leading_day("d")).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 2), None, None]


def test_clean_panel_fills_prices_and_volume_and_drops_leading_gaps(spark):
    rows = bar_rows("A", [None, 10.0, None, 12.0], [5, 6, None, 8])
    out = bars.clean_panel(spark.createDataFrame(rows, PRICE_BARS))
    assert col_by_date(out, "close") == [10.0, 10.0, 12.0]
    assert col_by_date(out, "volume") == [6, 0, 8]


def test_clean_panel_keeps_latest_delivery_and_ignores_row_order(spark):
    early, late = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2)
    rows = [
        ("A", "2024-01-01", 1.0, 1.0, 1.0, 1.0, None, 1, early),
        ("A", "2024-01-01 00:00:00-05:00", 2.0, 2.0, 2.0, 2.0, None, 2, early),  # same time, text sorts last
        ("A", "2024-01-02", 3.0, 3.0, 3.0, float("nan"), None, 3, early),
        ("A", "2024-01-02", 4.0, 4.0, 4.0, 4.0, None, 4, late),  # a later correction
        ("A", "2024-01-02", 4.0, 4.0, 4.0, 4.0, None, 4, late),  # exact re-delivery
        ("A", "n/a", 9.0, 9.0, 9.0, 9.0, None, 9, late),
    ]
    expected = [(dt.date(2024, 1, 1), 2.0, 2), (dt.date(2024, 1, 2), 4.0, 4)]
    for _ in range(3):
        random.shuffle(rows)
        out = bars.clean_panel(spark.createDataFrame(rows, PRICE_BARS).repartition(3))
        assert [(r.date, r.close, r.volume) for r in out.orderBy("date").collect()] == expected


def test_restrict_bars_quarantines_unknown_tickers_and_unreadable_dates(spark):
    rows = bar_rows("A", [1.0, 2.0]) + bar_rows("Z", [1.0]) + [("A", "bad", 1.0, 1.0, 1.0, 1.0, None, 1, dt.datetime(2024, 6, 1))]
    universe = spark.createDataFrame([("A", "Alpha", "X", D0, None)], "ticker string, company string, exchange string, listed_on date, delisted_on date")
    kept, quarantined = bars.restrict_bars(spark.createDataFrame(rows, PRICE_BARS), universe, "2024-01-01", "2024-01-02")
    assert [r.date for r in kept.collect()] == ["2024-01-01"]
    assert sorted(r.reason for r in quarantined.collect()) == ["unknown_ticker", "unreadable_date"]


# ------------------------------------------------------------ time windows

def test_full_frame_needs_n_non_null_values(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([None, 1.0, 2.0, 3.0, None, 4.0])], "i int, x double")
    w = Window.partitionBy(F.lit(1)).orderBy("i")
    got = [r[0] for r in df.withColumn("m", full_frame(F.avg("x"), F.col("x"), w, 2)).orderBy("i").select("m").collect()]
    assert got == [None, None, 1.5, 2.5, None, None]


def test_rsi_uses_simple_means(spark):
    p = panel(spark, [("A", d, c, 1) for d, c in zip(days(4), [10.0, 11.0, 13.0, 12.0])])
    close_all(col_by_date(indicators.with_rsi(p, 3), "rsi_3"), [None, None, 100.0, 75.0])
    flat = panel(spark, [("A", d, 10.0, 1) for d in days(3)])
    assert col_by_date(indicators.with_rsi(flat, 3), "rsi_3") == [None, None, None]


def test_obv_adds_signed_volume(spark):
    p = panel(spark, [("A", d, c, v) for d, c, v in zip(days(4), [10.0, 11.0, 11.0, 9.0], [5, 6, 7, 8])])
    assert col_by_date(indicators.with_obv_signal(p), "obv") == [None, 6.0, 6.0, -2.0]


def test_ema_recurrence_starts_at_first_close(spark):
    p = panel(spark, [("A", d, c, 1) for d, c in zip(days(4), [10.0, 11.0, 13.0, 12.0])]).select("ticker", "date", "close")
    out = indicators.with_macd(p, fast=3, slow=3, signal=3)
    close_all(col_by_date(out, "ema_12"), [10.0, 10.5, 11.75, 11.875])


def test_volatility_is_null_for_the_first_rows_and_zero_when_flat(spark):
    p = panel(spark, [("A", d, 10.0, 1) for d in days(20)])
    vol = col_by_date(indicators.with_volatility(indicators.with_log_return(p)), "volatility_14d")
    assert vol[:14] == [None] * 14
    assert all(v == 0.0 for v in vol[14:])


# ------------------------------------------------------------ cross-section

def test_rank_target_ties_share_the_mean_rank(spark):
    rows = [("A", 3.0), ("B", 1.0), ("C", 3.0), ("D", None), ("E", 2.0)]
    df = spark.createDataFrame([(t, D0, x) for t, x in rows], "ticker string, date date, target_fwd_return double")
    got = {r.ticker: r.target for r in cross_section.with_rank_target(df).collect()}
    assert got == {"A": 0.375, "B": -0.25, "C": 0.375, "D": None, "E": 0.0}


def test_cross_sectional_z_needs_two_returns_and_spread(spark):
    rows = [("A", D0, 1.0), ("B", D0, 3.0), ("A", D0 + dt.timedelta(1), 1.0), ("A", D0 + dt.timedelta(2), 2.0), ("B", D0 + dt.timedelta(2), 2.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, log_return double")
    got = {(r.ticker, r.date.day): r.cross_sectional_z for r in cross_section.with_cross_sectional_z(df).collect()}
    assert math.isclose(got[("A", 1)], -1 / math.sqrt(2)) and math.isclose(got[("B", 1)], 1 / math.sqrt(2))
    assert got[("A", 2)] is None and got[("A", 3)] is None


def test_split_plan_equals_the_window_plan_on_a_hot_date(spark):
    # One date holds most rows, with long runs of tied values and some NULLs,
    # so its range pieces cut through tie groups' neighbourhoods.
    rows = []
    for i in range(3000):
        x = None if i % 97 == 0 else float(i % 40) if i % 3 else float(i) / 7.0
        rows.append((f"T{i:04d}", D0, x))
    for d in range(1, 6):
        for i in range(d + 1):
            rows.append((f"T{i:04d}", D0 + dt.timedelta(d), None if i == 0 else float(i % 2)))
    rows.append(("T0000", D0 + dt.timedelta(9), None))
    df = spark.createDataFrame(rows, "ticker string, date date, target_fwd_return double").withColumn(
        "log_return", F.col("target_fwd_return")
    )
    window = cross_section.with_cross_sectional_z(cross_section.with_rank_target(df))
    split = cross_section.with_cross_sectional_z(cross_section.with_rank_target(df, split=True), split=True)
    assert split.columns == window.columns
    w = {(r.ticker, r.date): r for r in window.collect()}
    s = {(r.ticker, r.date): r for r in split.collect()}
    assert w.keys() == s.keys() and len(s) == len(rows)
    for k, a in w.items():
        b = s[k]
        assert a.target == b.target, (k, a, b)
        if a.cross_sectional_z is None:
            assert b.cross_sectional_z is None, (k, a, b)
        else:
            assert math.isclose(a.cross_sectional_z, b.cross_sectional_z, rel_tol=1e-9, abs_tol=1e-12)
    ranked = cross_section.split_average_rank(df, "target_fwd_return", ["date"], "r", "n", parts=16)
    assert ranked.where(F.col("target_fwd_return").isNotNull() & F.col("r").isNull()).count() == 0
    assert cross_section.split_needed(df, limit=2999) and not cross_section.split_needed(df, limit=3000)


def test_split_backtest_equals_the_window_backtest(spark):
    # Made-up predictions: a crowded date with tied and NaN predictions, NULL
    # predictions, volatilities and forward returns, a date without any
    # prediction, a date whose picks have no forward return, and small dates.
    rnd = random.Random(11)
    rows = []
    for i in range(1500):
        pred = None if i % 31 == 0 else float("nan") if i % 211 == 3 else float(rnd.randint(0, 20))
        vol = None if i % 97 == 5 else 0.01 + rnd.random() / 10
        fwd = None if i % 43 == 0 else rnd.gauss(0, 0.02)
        rows.append((f"T{i:04d}", D0, pred, vol, fwd))
    rows += [(f"T{i:04d}", D0 + dt.timedelta(1), None, 0.02, 0.01 * i) for i in range(4)]
    rows += [(f"T{i:04d}", D0 + dt.timedelta(2), float(i), 0.02, None if i >= 2 else 0.01) for i in range(9)]
    for d in range(3, 8):
        rows += [(f"T{i:04d}", D0 + dt.timedelta(d), float((i * d) % 4), 0.01 * (i + 1), 0.001 * i - 0.002) for i in range(d)]
    df = spark.createDataFrame(
        rows, "ticker string, date date, prediction double, volatility_14d double, target_fwd_return double"
    )
    for top_n in (5, 1):
        window = {r.date: r for r in portfolio.backtest(df, top_n, split=False).collect()}
        split = {r.date: r for r in portfolio.backtest(df, top_n, split=True).collect()}
        assert window.keys() == split.keys()
        for d, a in window.items():
            b = split[d]
            for c in ("strategy_return", "benchmark_return", "strategy_equity", "benchmark_equity"):
                if a[c] is None:
                    assert b[c] is None, (d, c, a, b)
                else:
                    assert math.isclose(a[c], b[c], rel_tol=1e-12, abs_tol=1e-15), (d, c, a, b)
    picks = portfolio.top_picks(df, 5).where("is_top_pick").select("date", "ticker", "daily_rank")
    split_picks = portfolio.split_top_picks(df, 5).select("date", "ticker", "daily_rank")
    assert sorted(picks.collect()) == sorted(split_picks.collect())

    cols = ["date", "ticker", "daily_rank", "is_top_pick", "position"]
    window_rows = portfolio.inverse_vol_weights(portfolio.top_picks(df, 5)).select(*cols).collect()
    split_rows = portfolio.inverse_vol_weights(portfolio.top_picks(df, 5, split=True), split=True).select(*cols).collect()
    assert len(window_rows) == len(split_rows) == len(rows)
    by_key = {(r.date, r.ticker): r for r in split_rows}
    for a in window_rows:
        b = by_key[(a.date, a.ticker)]
        assert (a.daily_rank, a.is_top_pick) == (b.daily_rank, b.is_top_pick), (a, b)
        if a.position is None:
            assert b.position is None, (a, b)
        else:
            assert math.isclose(a.position, b.position, rel_tol=1e-12, abs_tol=1e-15), (a, b)


def test_rank_correlation_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (4.0, 4.0)], "p double, t double").withColumn("k", F.lit(1))
    ranked = df.select("k", average_rank("p", ["k"]).alias("rp"), average_rank("t", ["k"]).alias("rt"))
    ic = ranked.groupBy("k").agg(rank_correlation("rp", "rt").alias("ic")).first().ic
    assert math.isclose(ic, 0.948683, abs_tol=1e-6)


# ------------------------------------------------------------------- news

LEXICON = [("strong", 2.0), ("weak", -2.0), ("good", 1.5), ("bad", -2.5), ("great", 3.0), ("awful", -3.0), ("fears", -1.5), ("hopes", 1.5)]
MODIFIERS = [("very", "booster"), ("slightly", "dampener"), ("not", "negator"), ("but", "contrast")]
SCORES = [
    ("Stocks look strong today", 0.4588),
    ("Stocks look very strong today", 0.5095),
    ("Stocks do not look strong today", -0.3570),
    ("Stocks look GREAT today", 0.6940),
    ("Stocks look strong today!", 0.5093),
    ("Stocks look strong but fears grow", -0.3071),
    ("Stocks look flat today", 0.0),
    (" \t  ", 0.0),
]


def test_headline_scores(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "token string, kind string")
    df = spark.createDataFrame([(i, D0, t) for i, (t, _) in enumerate(SCORES)], "headline_id long, date date, title string")
    got = {r.headline_id: r.score for r in news.score_headlines(df, lex, mods).collect()}
    for i, (_, expected) in enumerate(SCORES):
        assert math.isclose(got[i], expected, abs_tol=1e-9), (SCORES[i], got[i])


def test_published_stamps(spark):
    cases = [
        (" 2021-09-20 07:16 ", dt.date(2021, 9, 20)),
        ("2021-09-20T13:06:43-04:00", dt.date(2021, 9, 20)),
        ("2021-09-20T13:06:43Z", dt.date(2021, 9, 20)),
        ("2021-09-20", dt.date(2021, 9, 20)),
        ("Sep 20, 2021", None),
        ("20/09/2021", None),
        ("2021-02-30", None),
        ("0000-00-00", None),
        ("2021-09-20 25:00", None),
        ("TBD", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "p string")
    got = [r[0] for r in df.select(news.published_day("p")).collect()]
    assert got == [e for _, e in cases]


def test_clean_headlines_uses_the_earliest_delivery(spark):
    t0 = dt.datetime(2021, 1, 1, 12)
    rows = [
        (1, "2021-01-01 10:00:00", "Later copy is ignored", t0 + dt.timedelta(hours=1)),
        (1, "n/a", "First copy decides", t0),
        (2, "2021-01-02", "", t0),
        (3, "2021-01-03", "   ", t0),
    ]
    df = spark.createDataFrame(rows, "headline_id long, published string, title string, received_at timestamp")
    clean, quarantine = news.clean_headlines(df)
    assert [(r.headline_id, r.title) for r in clean.collect()] == [(3, "   ")]
    assert sorted((r.headline_id, r.reason) for r in quarantine.collect()) == [(1, "bad_date"), (2, "no_title")]


def test_smoothing_skips_days_without_news_and_join_fills_neutral(spark):
    fri = dt.date(2024, 1, 5)
    scored = spark.createDataFrame(
        [(fri, 0.3), (fri + dt.timedelta(1), 0.6), (fri + dt.timedelta(2), 0.0), (fri + dt.timedelta(3), -0.3)],
        "date date, score double",
    )
    macro = news.macro_sentiment(scored, "2024-01-01", "2024-12-31")
    p = panel(spark, [("A", d, 10.0, 1) for d in (fri, fri + dt.timedelta(3), fri + dt.timedelta(4))])
    out = features.fill_neutral_sentiment(features.join_sentiment(p, macro)).orderBy("date").collect()
    assert [(r.macro_sentiment, r.macro_news_volume) for r in out] == [(0.0, 0), (-0.3, 1), (0.0, 0)]
    assert math.isclose(out[1].macro_sentiment_3d, 0.1) and out[0].macro_sentiment_3d == 0.0


def test_merge_audit_counts_repeated_sentiment_dates(spark):
    p = panel(spark, [(t, D0, 10.0, 1) for t in "ABC"])
    sent = spark.createDataFrame([(D0, 0.1, 1, 0.1), (D0, 0.2, 1, 0.2)], "date date, macro_sentiment double, macro_news_volume long, macro_sentiment_3d double")
    row = features.merge_audit(p, sent).first()
    assert (row.rows_before, row.rows_after, row.stable, row.unmatched_rows) == (3, 6, False, 0)
    with pytest.raises(ValueError):
        features.refresh_sentiment(p, sent)


# --------------------------------------------------------------- portfolio

def test_top_picks_break_ties_by_ticker(spark):
    df = spark.createDataFrame([("A", D0, 1.0), ("B", D0, 2.0), ("C", D0, 2.0)], "ticker string, date date, prediction double")
    got = {r.ticker: r.daily_rank for r in portfolio.top_picks(df).collect()}
    assert got == {"A": 3, "B": 1, "C": 2}


def test_inverse_vol_weights(spark):
    df = spark.createDataFrame([("A", D0, True, 0.01), ("B", D0, True, 0.03), ("C", D0, False, 0.02)], "ticker string, date date, is_top_pick boolean, volatility_14d double")
    got = {r.ticker: r.position for r in portfolio.inverse_vol_weights(df).collect()}
    close_all([got["A"], got["B"], got["C"]], [0.749988, 0.250012, 0.0])


def _report(spark, returns):
    df = spark.createDataFrame([(d, r, r) for d, r in zip(days(len(returns)), returns)], "date date, strategy_return double, benchmark_return double")
    return portfolio.equity_curves(df)


def test_equity_and_metrics(spark):
    report = _report(spark, [0.01, -0.02, 0.03, -0.01])
    close_all([r.strategy_equity for r in report.orderBy("date").collect()], [1.010050, 0.990050, 1.020201, 1.010050])
    m = {r.portfolio: r for r in portfolio.backtest_metrics(report).collect()}["strategy"]
    close_all([m.cagr, m.volatility, m.sharpe, m.sortino], [0.877611, 0.351994, 1.789802, 5.612486])


def test_downside_without_losses_and_with_one_loss(spark):
    none = {r.portfolio: r for r in portfolio.backtest_metrics(_report(spark, [0.01, 0.02, 0.03])).collect()}["strategy"]
    assert none.downside_vol == 1e-9
    one = {r.portfolio: r for r in portfolio.backtest_metrics(_report(spark, [0.01, -0.02, 0.03])).collect()}["strategy"]
    assert one.downside_vol is None and one.sortino is None
    kpi = portfolio.dashboard_kpis(portfolio.portfolio_metrics(_report(spark, [0.01, -0.02, 0.03]))).first()
    assert kpi.sortino_diff is None and kpi.capital == 100000.0
    with pytest.raises(ValueError):
        portfolio.dashboard_kpis(portfolio.portfolio_metrics(_report(spark, [0.01])), capital=10.0)


def test_dashboard_text(spark):
    df = spark.createDataFrame(
        [(D0, 0.025, -0.0013, 1.0100502, -0.012345), (D0 + dt.timedelta(1), -0.00001, 0.0, 1.0, 1.0)],
        "date date, strategy_return double, benchmark_return double, strategy_equity double, benchmark_equity double",
    )
    rows = portfolio.dashboard_daily_table(df).orderBy("date").collect()
    assert (rows[0].strategy_return_text, rows[0].benchmark_return_text) == ("2.5%", "-0.13%")
    assert (rows[1].strategy_return_text, rows[1].benchmark_return_text) == ("-0.0%", "0.0%")
    assert rows[0].strategy_value_text == "$101,005.02"
    assert rows[0].benchmark_value_text == "$-1,234.50"


def test_sweep_at_five_equals_the_backtest(spark):
    rows = []
    rnd = random.Random(7)
    for d in days(30):
        for t in "ABCDEFGH":
            rows.append((t, d, rnd.uniform(-1, 1), rnd.uniform(0.01, 0.05), rnd.uniform(-0.03, 0.03)))
    df = spark.createDataFrame(rows, "ticker string, date date, prediction double, volatility_14d double, target_fwd_return double")
    sweep = {r.top_n: r for r in portfolio.top_n_sweep(df).collect()}
    m = {r.portfolio: r for r in portfolio.backtest_metrics(portfolio.backtest(df)).collect()}["strategy"]
    assert sorted(sweep) == list(range(1, 11))
    close_all([sweep[5].total_return, sweep[5].sharpe, sweep[5].sortino], [m.total_return, m.sharpe, m.sortino], 1e-12)


def test_drawdowns(spark):
    report = _report(spark, [0.1, -0.2, -0.1, 0.25, 0.1, -0.05])
    row = {r.portfolio: r for r in portfolio.drawdowns(report).collect()}["strategy"]
    d = days(6)
    assert (row.peak_date, row.trough_date, row.recovery_date) == (d[0], d[2], d[4])
    close_all([row.max_drawdown], [math.exp(-0.3) - 1])
    assert row.days_under_water == 4


def test_turnover_sells_what_has_no_row(spark):
    d = days(3)
    held = [("A", d[0], 0.6), ("B", d[0], 0.4), ("A", d[1], 0.5), ("C", d[1], 0.5), ("D", d[1], 0.0)]
    report = spark.createDataFrame([(x, 0.01) for x in d], "date date, strategy_return double")
    rows = portfolio.turnover(spark.createDataFrame(held, "ticker string, date date, position double"), report).orderBy("date").collect()
    close_all([r.turnover for r in rows], [1.0, 1.0, 1.0])
    close_all([r.net_equity for r in rows], [math.exp(0.009 * n) for n in (1, 2, 3)])


# ------------------------------------------------------------ walk-forward

def test_folds_for_600_dates(spark):
    cal = spark.createDataFrame([(d, i) for i, d in enumerate(days(600))], "date date, date_idx int")
    folds = wf.walk_forward_folds(cal).orderBy("fold").collect()
    d = days(600)
    assert [(f.train_start, f.train_end, f.test_start, f.test_end) for f in folds] == [
        (d[0], d[502], d[504], d[563]),
        (d[60], d[562], d[564], d[599]),
    ]


def test_fold_roles_match_a_range_join(spark):
    n = 777
    cal = spark.createDataFrame([(d, i) for i, d in enumerate(days(n))], "date date, date_idx int")
    folds = wf.walk_forward_folds(cal).collect()
    brute = set()
    for f in folds:
        for d in days(n):
            if f.train_start <= d <= f.train_end:
                brute.add((d, f.fold, "train"))
            if f.test_start <= d <= f.test_end:
                brute.add((d, f.fold, "test"))
    got = {(r.date, r.fold, r.role) for r in wf.fold_roles(cal).collect()}
    assert got == brute


# ------------------------------------------------------------ diagnostics


def test_rank_correlation_of_a_very_large_date(spark):
    n = 2_300_000
    ranks = spark.range(1, n + 1).select(F.col("id").cast("double").alias("a"), (n + 1 - F.col("id")).cast("double").alias("b"))
    up, down = ranks.agg(rank_correlation("a", "a"), rank_correlation("a", "b")).first()
    assert (up, down) == (1.0, -1.0)


def test_repeated_lexicon_token_is_an_error(spark):
    stories = spark.createDataFrame([(1, "good day")], "headline_id long, title string")
    lexicon = spark.createDataFrame([("good", 1.0), ("good", 2.0)], "token string, valence double")
    with pytest.raises(Exception, match="repeats the token good"):
        news.score_headlines(stories, lexicon, spark.createDataFrame([], "token string, kind string")).collect()


def test_fingerprint_sees_files_of_a_partitioned_table(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(path)
    before = stage.input_fingerprint(spark, [path])
    spark.range(9).selectExpr("id", "0 AS part").write.mode("append").partitionBy("part").parquet(path)
    assert stage.input_fingerprint(spark, [path]) != before


def test_total_returns_include_dividends(spark):
    """Closes 10 and 9.5 with a dividend of 0.5 between them: shareholders lost nothing."""
    clean = spark.createDataFrame([("A", D0, 10.0), ("A", D0 + dt.timedelta(days=1), 9.5), ("A", D0 + dt.timedelta(days=2), 9.5)], "ticker string, date date, close double")
    ex = D0 + dt.timedelta(days=1)
    actions = [("A", ex, "dividend", 1.0), ("A", ex, "dividend", 1.0), ("A", D0 + dt.timedelta(days=2), "split", 2.0), ("A", D0, "dividend", 3.0), ("A", ex, "dividend", -1.0), ("B", ex, "dividend", 1.0)]
    got = total_return.total_return_panel(clean, spark.createDataFrame(actions, "ticker string, ex_date date, kind string, value double")).orderBy("date").collect()
    assert [r.adj_factor for r in got] == pytest.approx([0.95, 1.0, 1.0])
    assert got[0].total_return is None and [r.total_return for r in got[1:]] == pytest.approx([0.0, 0.0])


def test_quintiles_of_six_rows(spark):
    rows = [("ABCDEF"[i], D0, -float(i), float(i)) for i in range(6)] + [("A", D0 + dt.timedelta(days=1), 1.0, 9.0)]
    picks = portfolio.top_picks(spark.createDataFrame(rows, "ticker string, date date, prediction double, target_fwd_return double"))
    got = {r.quintile: (r.dates, r.rows, r.mean_return, r.hit_rate) for r in portfolio.quintile_returns(picks).collect()}
    assert got == {1: (1, 2, 0.5, 0.0), 2: (1, 1, 2.0, 0.0), 3: (1, 1, 3.0, 1.0), 4: (1, 1, 4.0, 1.0), 5: (1, 1, 5.0, 1.0)}


def moves(df):
    """How often rows are shuffled by a key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_quintile_report_reads_what_it_stored(spark):
    rows = [("ABCDE"[i], D0, -float(i), float(i)) for i in range(5)]
    report = quintile_report(spark.createDataFrame(rows, "ticker string, date date, prediction double, target_fwd_return double"))
    assert moves(report) == 0 and {r.quintile: r.mean_return for r in report.collect()} == {i + 1: float(i) for i in range(5)}


def test_drift_counts_every_fold_in_one_sorted_pass_also_when_equal_values_span_batches():
    # Day 1 trains fold 0; day 2 tests fold 0 and trains fold 1; day 3 tests fold 1; day 9 is in no window.
    member = np.array([[[0, 0], [0, 0]], [[1, 0], [0, 0]], [[0, 1], [1, 0]], [[0, 0], [0, 1]], [[0, 0], [0, 0]]])
    rows = [(1.0, 1, 2), (2.0, 1, 1), (2.0, 2, 1), (2.0, 9, 5), (3.0, 1, 1), (3.0, 2, 3), (3.0, 3, 1), (math.nan, 3, 1), (math.nan, 2, 2)]
    totals = np.array([[[[4, 6], [6, 2]]]])
    batches = [
        pa.RecordBatch.from_pydict({"piece": [0] * len(part), "feature": [0] * len(part), "v": [r[0] for r in part], "day": [r[1] for r in part], "n": [r[2] for r in part]})
        for part in (rows[:2], rows[2:5], rows[5:8], rows[8:])
    ]
    found = [row for batch in drift._differences(["x"], np.array([0, 1], np.int32), totals, member, 1)(iter(batches)) for row in batch.to_pylist()]
    ks = {fold: max(r["ks"] for r in found if r["fold"] == fold) for fold in (0, 1)}
    # Up to 2.0, fold 0 has 3 of 4 training and 1 of 6 test rows, and fold 1 has 1 of 6 and none of 2.
    assert ks == {0: pytest.approx(3 / 4 - 1 / 6), 1: pytest.approx(1 / 6)}


def test_drift_of_small_samples(spark):
    first, second = days(2)
    rows = [(first, v, z) for v, z in ((1.0, 0.0), (2.0, -0.0), (3.0, 0.0), (4.0, 0.0))] + [(second, v, -0.0) for v in (3.0, 4.0)]
    roles = spark.createDataFrame([(first, 0, "train"), (second, 0, "test"), (first, 1, "train")], "date date, fold int, role string")
    got = drift.feature_drift(spark.createDataFrame(rows, "date date, x double, zero double"), roles, ("x", "zero")).collect()
    assert sorted(map(tuple, got)) == [(0, "x", 4, 2, 0.5), (0, "zero", 4, 2, 0.0)]


def test_final_window_skips_the_date_before_the_picks(spark):
    calendar = spark.createDataFrame([(d,) for d in days(8)], "date date")
    assert wf.latest_window(calendar, D0 + dt.timedelta(days=7), train_size=5) == (D0 + dt.timedelta(days=2), D0 + dt.timedelta(days=5))
    with pytest.raises(ValueError, match="needs 5 trading dates"):
        wf.latest_window(calendar, D0 + dt.timedelta(days=4), train_size=5)


def test_top_features_order_ties_by_name(spark):
    rows = [(0, "b", 0.5), (1, "b", 0.25), (0, "a", 0.375), (1, "a", 0.375), (0, "c", 0.5), (1, "c", 0.5)]
    got = wf.top_features(spark.createDataFrame(rows, wf.IMPORTANCE_SCHEMA), k=2).orderBy("rank").collect()
    assert [(r["rank"], r.feature, r.importance) for r in got] == [(1, "c", 0.5), (2, "a", 0.375)]
