"""Jobs without a reference statement, checked against brute-force versions and their laws."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickerflow.operators import cross_section as xs
from tickerflow.operators import indicators as ind
from tickerflow.operators.news import title_normal_form
from tickerflow.plans import inputs, news


def test_approx_distinct_titles_is_close_to_the_exact_count(spark, data_root):
    folder = data_dir(data_root, "sf0.01")
    got = {r.date: r for r in news.approx_distinct_titles(spark, folder).collect()}
    exact = (
        inputs.clean_headlines(spark, folder)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(title_normal_form("title")).alias("d"))
        .collect()
    )
    assert set(got) == {r.date for r in exact}
    within = 0
    for r in exact:
        g = got[r.date]
        assert g.headlines == r.n and g.distinct_titles <= g.headlines
        within += abs(g.distinct_titles - r.d) <= 0.05 * r.d
    assert within >= 0.95 * len(exact)


def test_split_cross_section_equals_the_window_plan_on_the_tables(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = data_dir(data_root, name)
        panel = inputs.clean_panel(spark, folder).transform(ind.with_log_return).transform(ind.with_forward_return)
        window = xs.with_cross_sectional_z(xs.with_rank_target(panel))
        split = xs.with_cross_sectional_z(xs.with_rank_target(panel, split=True), split=True)
        assert split.columns == window.columns
        w = {(r.ticker, r.date): (r.target, r.cross_sectional_z) for r in window.collect()}
        s = {(r.ticker, r.date): (r.target, r.cross_sectional_z) for r in split.collect()}
        assert w.keys() == s.keys()
        for k, (t, z) in w.items():
            t2, z2 = s[k]
            assert t == t2, (name, k)
            assert (z is None and z2 is None) or math.isclose(z, z2, rel_tol=1e-9, abs_tol=1e-12), (name, k)
