"""Portfolio analytics over a predictions table: picks, weights, returns, metrics.

One shuffle by date serves ranking, weighting and the daily aggregate (or,
for a date too large for one task, salted slices pick candidates first); the
daily table (one row per date, bounded by the calendar) is then compounded
with an ordered window and summarised by one aggregate.  Strategy and
benchmark are handled as rows of one long (portfolio, date, return) table so
every metric is written once.

Every function takes optional ``keys``: extra partition columns (such as
``top_n`` in the concentration sweep) that run several portfolios in the
same plan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.cross_section import split_average_rank, split_needed

PERIODS_PER_YEAR = 252
VOL_FLOOR = 1e-6
NO_LOSS_DOWNSIDE = 1e-9
TRADING_COST = 0.001
CAPITAL_MIN, CAPITAL_MAX = 1_000.0, 100_000_000.0


def pick_order_key(prediction: str = "prediction", ticker: str = "ticker"):
    """One ascending sort key for the pick order: descending prediction (NaN
    first, NULL last), then ticker."""
    p = F.col(prediction)
    return F.struct(
        p.isNull().alias("missing"),
        F.when(F.isnan(p), F.lit(0)).otherwise(F.lit(1)).alias("finite"),
        (-p).alias("negated"),
        F.col(ticker).alias("ticker"),
    )


def top_picks(predictions: DataFrame, top_n: int | str = 5, keys=(), split: bool = False) -> DataFrame:
    """daily_rank (ordinal, descending prediction, ties to the earlier ticker, NULLs last)
    and is_top_pick (rank <= top_n with a prediction).

    ``split=True`` ranks each date in range pieces instead of one window; it
    needs one row per (ticker, date), where the ordinal rank of the pick
    order is its average-tie rank.
    """
    n = F.col(top_n) if isinstance(top_n, str) else F.lit(top_n)
    if split:
        keyed = predictions.withColumn("_order", pick_order_key())
        ranked = split_average_rank(keyed, "_order", [*keys, "date"], "_rank", "_count")
        with_rank = ranked.withColumn("daily_rank", F.col("_rank").cast("int")).drop("_order", "_rank", "_count")
    else:
        w = Window.partitionBy(*keys, "date").orderBy(F.desc_nulls_last("prediction"), F.asc("ticker"))
        with_rank = predictions.withColumn("daily_rank", F.row_number().over(w).cast("int"))
    return with_rank.withColumn("is_top_pick", (F.col("daily_rank") <= n) & F.col("prediction").isNotNull())


def inverse_vol_weights(picks: DataFrame, keys=(), split: bool = False) -> DataFrame:
    """position = (1/(vol + 1e-6)) / the date's sum for picks, 0 otherwise.

    ``split=True`` takes the date sums from a partial aggregate joined back
    by date instead of a window over the whole date.
    """
    inv = F.when(F.col("is_top_pick"), 1.0 / (F.col("volatility_14d") + VOL_FLOOR)).otherwise(F.lit(0.0))
    with_inv = picks.withColumn("_inv", inv)
    if split:
        sums = with_inv.groupBy(*keys, "date").agg(F.sum("_inv").alias("_total"))
        with_inv = with_inv.join(sums, [*keys, "date"], "left").select(*with_inv.columns, "_total")
        total = F.col("_total")
    else:
        total = F.sum("_inv").over(Window.partitionBy(*keys, "date"))
    return (
        with_inv.withColumn("position", F.when(total > 0, F.col("_inv") / total).otherwise(F.lit(0.0)))
        .drop("_inv", "_total")
    )


def daily_returns(positions: DataFrame, keys=()) -> DataFrame:
    """Per date: strategy = sum(position * forward return); benchmark = mean forward return."""
    return positions.groupBy(*keys, "date").agg(
        F.sum(F.col("position") * F.col("target_fwd_return")).alias("strategy_return"),
        F.avg("target_fwd_return").alias("benchmark_return"),
    )


def equity_curves(daily: DataFrame, keys=()) -> DataFrame:
    """exp of the running sum of each daily return column, in date order."""
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumns(
        {
            "strategy_equity": F.exp(F.sum("strategy_return").over(w)),
            "benchmark_equity": F.exp(F.sum("benchmark_return").over(w)),
        }
    ).select(*keys, "date", "strategy_return", "benchmark_return", "strategy_equity", "benchmark_equity")


def split_top_picks(predictions: DataFrame, top_n: int | str = 5, keys=()) -> DataFrame:
    """Only the picks of ``top_picks`` (with their daily_rank), for dates too large for one task.

    Each date is cut into slices by a hash of the ticker; a slice keeps its
    own best ``top_n`` rows, so a date leaves at most ``top_n`` candidates
    per slice, and the final ranking by date runs on candidates only.  The
    order is the same (descending prediction, then ticker), so for a table
    with one row per (ticker, date) the picks are the same rows.
    """
    slices = int(predictions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = F.col(top_n) if isinstance(top_n, str) else F.lit(top_n)
    order = [F.desc_nulls_last("prediction"), F.asc("ticker")]
    rows = predictions.where(F.col("prediction").isNotNull()).withColumn(
        "_slice", F.pmod(F.xxhash64("ticker"), F.lit(slices))
    )
    local = Window.partitionBy(*keys, "date", "_slice").orderBy(*order)
    candidates = rows.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n).drop("_slice", "_r")
    final = Window.partitionBy(*keys, "date").orderBy(*order)
    ranked = candidates.withColumn("daily_rank", F.row_number().over(final).cast("int"))
    return ranked.where(F.col("daily_rank") <= n).withColumn("is_top_pick", F.lit(True))


def split_daily_returns(predictions: DataFrame, top_n: int | str = 5, keys=()) -> DataFrame:
    """``daily_returns`` of the top-N inverse-volatility portfolio without sorting a whole date.

    Weights and the strategy sum come from the picks alone (unpicked rows
    weigh 0); the benchmark mean and the count of forward returns come from a
    partial aggregate over every row.  A date whose picks give no product
    still earns 0 when some unpicked row has a forward return, as in the
    row-level sum.
    """
    weighted = inverse_vol_weights(split_top_picks(predictions, top_n, keys), keys)
    strategy = weighted.groupBy(*keys, "date").agg(
        F.sum(F.col("position") * F.col("target_fwd_return")).alias("_s"),
        F.count("target_fwd_return").alias("_pf"),
    )
    bench = predictions.groupBy(*keys, "date").agg(
        F.avg("target_fwd_return").alias("benchmark_return"), F.count("target_fwd_return").alias("_af")
    )
    daily = bench.join(strategy, [*keys, "date"], "left")
    unpicked_returns = F.col("_af") - F.coalesce(F.col("_pf"), F.lit(0))
    value = F.coalesce(F.col("_s"), F.when(unpicked_returns > 0, F.lit(0.0)))
    return daily.select(*keys, "date", value.alias("strategy_return"), "benchmark_return")


def backtest(predictions: DataFrame, top_n: int | str = 5, keys=(), split: bool | None = None) -> DataFrame:
    """Predictions to the daily backtest table: returns and equity curves per date.

    ``split=None`` measures the largest date first and uses the split plan
    beyond ``HOT_DATE_ROWS`` rows.
    """
    if split is None:
        split = split_needed(predictions, keys=[*keys, "date"])
    if split:
        return equity_curves(split_daily_returns(predictions, top_n, keys), keys)
    picks = top_picks(predictions, top_n, keys)
    return equity_curves(daily_returns(inverse_vol_weights(picks, keys), keys), keys)


def turnover(positions: DataFrame, report: DataFrame, cost: float = TRADING_COST) -> DataFrame:
    """Per date of the backtest ``report``: units traded, and returns after ``cost`` per unit.

    ``positions`` holds (ticker, date, position); a ticker without a row has
    position 0, also before the first date.  A holding is bought on its date
    and sold on the next one, so a position that stays cancels out, and only
    held rows are shuffled.
    """
    following = report.select("date", F.lead("date").over(Window.orderBy("date")).alias("next_date"))
    held = positions.where(F.col("position") != 0).join(following, "date")
    bought = F.struct(F.col("date").alias("date"), F.col("position").alias("change"))
    sold = F.struct(F.col("next_date").alias("date"), (-F.col("position")).alias("change"))
    moves = held.select("ticker", F.inline(F.array(bought, sold))).groupBy("ticker", "date").agg(F.sum("change").alias("change"))
    traded = moves.groupBy("date").agg(F.sum(F.abs("change")).alias("turnover"))
    daily = report.select("date", "strategy_return").join(traded, "date", "left").withColumn("turnover", F.coalesce("turnover", F.lit(0.0)))
    daily = daily.withColumn("net_return", F.col("strategy_return") - cost * F.col("turnover"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("date", "turnover", "strategy_return", "net_return", F.exp(F.sum("net_return").over(so_far)).alias("net_equity"))


def _long(report: DataFrame, keys=()) -> DataFrame:
    return report.select(
        *keys,
        "date",
        F.explode(
            F.array(
                F.struct(F.lit("strategy").alias("portfolio"), F.col("strategy_return").alias("r"), F.col("strategy_equity").alias("e")),
                F.struct(F.lit("benchmark").alias("portfolio"), F.col("benchmark_return").alias("r"), F.col("benchmark_equity").alias("e")),
            )
        ).alias("p"),
    ).select(*keys, "date", "p.portfolio", "p.r", "p.e")


def portfolio_metrics(report: DataFrame, keys=()) -> DataFrame:
    """Per portfolio: total_return, cagr, volatility, sharpe, downside_vol, sortino, negatives."""
    root = math.sqrt(PERIODS_PER_YEAR)
    r = F.col("r")
    agg = _long(report, keys).groupBy(*keys, "portfolio").agg(
        F.count("r").alias("n"),
        F.max_by("e", "date").alias("last_e"),
        F.avg("r").alias("mean_r"),
        F.stddev_samp("r").alias("sd"),
        F.count_if(r < 0).alias("negatives"),
        F.stddev_samp(F.when(r < 0, r)).alias("sd_neg"),
    )
    volatility = F.col("sd") * root
    downside = (
        F.when(F.col("negatives") == 0, F.lit(NO_LOSS_DOWNSIDE))
        .when(F.col("negatives") == 1, F.lit(None).cast("double"))
        .otherwise(F.col("sd_neg") * root)
    )
    annual = F.col("mean_r") * PERIODS_PER_YEAR
    return agg.select(
        *keys,
        "portfolio",
        (F.col("last_e") - 1).alias("total_return"),
        (F.pow(F.col("last_e"), F.lit(float(PERIODS_PER_YEAR)) / F.col("n")) - 1).alias("cagr"),
        volatility.alias("volatility"),
        F.try_divide(annual, volatility).alias("sharpe"),
        downside.alias("downside_vol"),
        F.try_divide(annual, downside).alias("sortino"),
        F.col("negatives").cast("bigint").alias("negatives"),
    )


METRIC_COLUMNS = ("portfolio", "total_return", "cagr", "volatility", "sharpe", "downside_vol", "sortino")


def backtest_metrics(report: DataFrame) -> DataFrame:
    return portfolio_metrics(report).select(*METRIC_COLUMNS)


def _sides(metrics: DataFrame) -> DataFrame:
    """Strategy and benchmark metrics side by side in one row (s_* and b_* columns)."""
    cols = ("total_return", "cagr", "volatility", "sharpe", "sortino", "negatives")
    aggs = []
    for side, p in (("s", "strategy"), ("b", "benchmark")):
        for c in cols:
            aggs.append(F.max(F.when(F.col("portfolio") == p, F.col(c))).alias(f"{side}_{c}"))
    return metrics.agg(*aggs)


def benchmark_comparison(metrics: DataFrame) -> DataFrame:
    """Strategy minus benchmark per metric; beats_benchmark on a strictly higher Sortino."""
    s = _sides(metrics)
    return s.select(
        (F.col("s_total_return") - F.col("b_total_return")).alias("return_diff"),
        (F.col("s_cagr") - F.col("b_cagr")).alias("cagr_diff"),
        (F.col("s_volatility") - F.col("b_volatility")).alias("volatility_diff"),
        (F.col("s_sharpe") - F.col("b_sharpe")).alias("sharpe_diff"),
        (F.col("s_sortino") - F.col("b_sortino")).alias("sortino_diff"),
        F.coalesce(F.col("s_sortino") > F.col("b_sortino"), F.lit(False)).alias("beats_benchmark"),
    )


def check_capital(capital: float) -> float:
    capital = float(capital)
    if not CAPITAL_MIN <= capital <= CAPITAL_MAX:
        raise ValueError(f"capital must lie between {CAPITAL_MIN:,.0f} and {CAPITAL_MAX:,.0f}, got {capital}")
    return capital


def dashboard_kpis(metrics: DataFrame, capital: float = 100_000.0) -> DataFrame:
    """Dollar PnL for both sides, dollar alpha and metric gaps.

    The dashboard shows no Sortino for a side with fewer than two losing days.
    """
    capital = check_capital(capital)
    s = _sides(metrics)
    s_sortino = F.when(F.col("s_negatives") >= 2, F.col("s_sortino"))
    b_sortino = F.when(F.col("b_negatives") >= 2, F.col("b_sortino"))
    cap = F.lit(capital)
    return s.select(
        cap.alias("capital"),
        (cap * F.col("s_total_return")).alias("strategy_pnl"),
        (cap * F.col("b_total_return")).alias("benchmark_pnl"),
        (cap * F.col("s_total_return") - cap * F.col("b_total_return")).alias("pnl_alpha"),
        (F.col("s_total_return") - F.col("b_total_return")).alias("return_diff"),
        (F.col("s_cagr") - F.col("b_cagr")).alias("cagr_diff"),
        (F.col("s_volatility") - F.col("b_volatility")).alias("volatility_diff"),
        (F.col("s_sharpe") - F.col("b_sharpe")).alias("sharpe_diff"),
        (s_sortino - b_sortino).alias("sortino_diff"),
    )


def percent_text(r: F.Column) -> F.Column:
    """Return as a percentage: x100, rounded half-even to 2 places, shortest decimal, then '%'."""
    v = F.bround(r * 100, 2)
    # Rounding keeps the sign of a small loss ('-0.0%'), which a decimal round would drop.
    negative_zero = (v == 0) & (r * 100).cast("string").startswith("-")
    text = F.when(negative_zero, F.lit("-0.0")).otherwise(v.cast("string"))
    return F.concat(text, F.lit("%"))


def dollar_text(v: F.Column) -> F.Column:
    """'$' then the value with thousands separators and 2 decimals; the sign follows the '$'."""
    return F.concat(F.lit("$"), F.format_number(v, 2))


def dashboard_daily_table(report: DataFrame, capital: float = 100_000.0) -> DataFrame:
    capital = float(capital)
    sv = F.col("strategy_equity") * capital
    bv = F.col("benchmark_equity") * capital
    return report.select(
        "date",
        sv.alias("strategy_value"),
        bv.alias("benchmark_value"),
        percent_text(F.col("strategy_return")).alias("strategy_return_text"),
        percent_text(F.col("benchmark_return")).alias("benchmark_return_text"),
        dollar_text(sv).alias("strategy_value_text"),
        dollar_text(bv).alias("benchmark_value_text"),
    )


def top_n_sweep(predictions: DataFrame, sizes=range(1, 11)) -> DataFrame:
    """Strategy metrics for each portfolio size, in one plan.

    Only rows ranked within the largest size can be picked, so the ranked
    predictions are cut to those before being repeated once per size; every
    date keeps its rank-1 row and so appears for every size.
    """
    sizes = list(sizes)
    ranked = top_picks(predictions, max(sizes))
    cand = ranked.where(F.col("daily_rank") <= max(sizes)).drop("is_top_pick")
    per_size = cand.withColumn("top_n", F.explode(F.array(*[F.lit(n) for n in sizes])))
    per_size = per_size.withColumn(
        "is_top_pick", (F.col("daily_rank") <= F.col("top_n")) & F.col("prediction").isNotNull()
    )
    keys = ("top_n",)
    positions = inverse_vol_weights(per_size, keys)
    strat = positions.groupBy("top_n", "date").agg(
        F.sum(F.col("position") * F.col("target_fwd_return")).alias("strategy_return")
    )
    report = strat.withColumn("benchmark_return", F.lit(0.0))
    report = equity_curves(report, keys)
    m = portfolio_metrics(report, keys).where(F.col("portfolio") == "strategy")
    return m.select(
        F.col("top_n").cast("int"), "total_return", "cagr", "volatility", "sharpe", "downside_vol", "sortino"
    )


def drawdowns(report: DataFrame) -> DataFrame:
    """Per portfolio: deepest fall of equity below its running peak, with its dates.

    max_drawdown = min(equity / running peak - 1); peak_date is the date of
    the peak before the trough, trough_date the date of the deepest point,
    recovery_date the first later date back at or above that peak (NULL if
    none), and days_under_water the rows from peak to recovery (or to the
    end).  Runs on the one-row-per-date backtest table.
    """
    long = _long(report)
    w = Window.partitionBy("portfolio").orderBy("date")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    long = long.withColumn("peak", F.max("e").over(run)).withColumn("dd", F.col("e") / F.col("peak") - 1)
    long = long.withColumn("peak_date", F.max(F.when(F.col("e") == F.col("peak"), F.col("date"))).over(run))
    worst = long.groupBy("portfolio").agg(
        F.min_by(F.struct("dd", "date", "peak", "peak_date"), F.struct("dd", "date")).alias("w")
    )
    worst = worst.select(
        "portfolio",
        F.col("w.dd").alias("max_drawdown"),
        F.col("w.peak_date").alias("peak_date"),
        F.col("w.date").alias("trough_date"),
        F.col("w.peak").alias("_peak"),
    )
    after = long.join(worst.select("portfolio", "trough_date", "_peak"), "portfolio").where(
        (F.col("date") > F.col("trough_date")) & (F.col("e") >= F.col("_peak"))
    )
    recovery = after.groupBy("portfolio").agg(F.min("date").alias("recovery_date"))
    out = worst.join(recovery, "portfolio", "left")
    bounds = out.select("portfolio", F.col("peak_date").alias("_from"), "recovery_date")
    span = long.join(bounds, "portfolio").where(
        (F.col("date") > F.col("_from"))
        & (F.col("recovery_date").isNull() | (F.col("date") <= F.col("recovery_date")))
    )
    under = span.groupBy("portfolio").agg(F.count(F.lit(1)).alias("days_under_water"))
    return out.drop("_peak").join(under, "portfolio", "left").select(
        "portfolio",
        "max_drawdown",
        "peak_date",
        "trough_date",
        "recovery_date",
        F.coalesce("days_under_water", F.lit(0)).cast("bigint").alias("days_under_water"),
    )


def quintile_returns(picks: DataFrame, parts: int = 5) -> DataFrame:
    """Mean next-day return by fifth of each date's ranking, from ranked rows (``top_picks``) with ``target_fwd_return``.

    The first fifth holds the highest predictions; dates with fewer than ``parts`` rows are left out.
    Returns quintile, dates, rows, mean_return (each date counts equally) and hit_rate (share of dates
    on which the fifth beats all of the date's rows).
    """
    own = Window.partitionBy("date")
    rows = picks.select("date", "daily_rank", "target_fwd_return", F.count("*").over(own).alias("m"), F.avg("target_fwd_return").over(own).alias("all")).where(F.col("m") >= parts)
    quintile = (F.floor(parts * (F.col("daily_rank") - 1) / F.col("m")) + 1).cast("int")
    daily = rows.groupBy("date", "all", quintile.alias("quintile")).agg(F.count("*").alias("n"), F.avg("target_fwd_return").alias("mean"))
    return daily.groupBy("quintile").agg(
        F.count("*").alias("dates"),
        F.sum("n").alias("rows"),
        F.avg("mean").alias("mean_return"),
        F.avg((F.col("mean") > F.col("all")).cast("double")).alias("hit_rate"),
    )
