"""Technical indicators along each ticker's time axis.

All windows share ``partitionBy(ticker).orderBy(date)``, so Spark shuffles
the panel by ticker once and evaluates every frame from one sort.  Periods
count clean-panel rows, not calendar days.  A ticker's series is bounded by
the trading calendar (about 252 rows a year), so a window partition stays a
few thousand rows however many tickers the panel holds.

The exponential averages are the one recurrence a window cannot express (a
frame cannot see its own previous output): they run in a single grouped
pandas pass per ticker, Arrow-batched, over three narrow columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions.columns import by_ticker, full_frame, running, safe_div


def log_return(close: str = "close") -> F.Column:
    """ln(close / previous close); NULL on a ticker's first row or a non-positive close."""
    prev = F.lag(close).over(by_ticker())
    c = F.col(close)
    return F.when((c > 0) & (prev > 0), F.ln(c / prev))


def with_log_return(panel: DataFrame) -> DataFrame:
    return panel.withColumn("log_return", log_return())


def with_forward_return(panel: DataFrame) -> DataFrame:
    """target_fwd_return: the next row's log return (needs ``log_return``)."""
    return panel.withColumn("target_fwd_return", F.lead("log_return").over(by_ticker()))


def with_lagged_returns(panel: DataFrame, lags=(1, 2, 3)) -> DataFrame:
    w = by_ticker()
    return panel.withColumns({f"return_lag{k}": F.lag("log_return", k).over(w) for k in lags})


def with_price_to_sma(panel: DataFrame, n: int = 20) -> DataFrame:
    w = by_ticker()
    sma = full_frame(F.avg("close"), F.col("close"), w, n)
    return panel.withColumn(f"sma_{n}", sma).withColumn(
        f"price_to_sma_{n}", safe_div(F.col("close"), F.col(f"sma_{n}")) - 1
    )


def with_volatility(panel: DataFrame, n: int = 14) -> DataFrame:
    """Sample standard deviation of log return over complete n-row frames (not annualised)."""
    w = by_ticker()
    vol = full_frame(F.stddev_samp("log_return"), F.col("log_return"), w, n)
    return panel.withColumn(f"volatility_{n}d", vol)


def with_rsi(panel: DataFrame, period: int = 14) -> DataFrame:
    """Relative strength index from simple means of gains and losses.

    The first row's change counts as 0, so the index starts on row ``period``.
    100 * gain / (gain + loss): 100 with no losses, NULL with no movement.
    """
    w = by_ticker()
    delta = F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0))
    tmp = panel.withColumn("_delta", delta)
    gain = full_frame(F.avg(F.greatest(F.col("_delta"), F.lit(0.0))), F.col("_delta"), w, period)
    loss = full_frame(F.avg(F.greatest(-F.col("_delta"), F.lit(0.0))), F.col("_delta"), w, period)
    rsi = safe_div(100 * gain, gain + loss)
    return tmp.withColumn(f"rsi_{period}", rsi).drop("_delta")


def with_obv_signal(panel: DataFrame, n: int = 20) -> DataFrame:
    """On-balance volume and its z-score over complete n-row frames."""
    w = by_ticker()
    step = F.col("volume") * F.signum(F.col("close") - F.lag("close").over(w))
    tmp = panel.withColumn("_step", step).withColumn("obv", F.sum("_step").over(running(w)))
    mean = full_frame(F.avg("obv"), F.col("obv"), w, n)
    sd = full_frame(F.stddev_samp("obv"), F.col("obv"), w, n)
    return tmp.withColumn("obv_signal", safe_div(F.col("obv") - mean, sd)).drop("_step")


def with_bollinger_width(panel: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """(upper - lower) / mean for bands at mean +/- k sample deviations of close."""
    w = by_ticker()
    m = full_frame(F.avg("close"), F.col("close"), w, n)
    sd = full_frame(F.stddev_samp("close"), F.col("close"), w, n)
    width = safe_div((m + k * sd) - (m - k * sd), m)
    return panel.withColumn("bb_width", width)


# ---------------------------------------------------------------- EMA / MACD

EMA_OUTPUT = ("ema_12", "ema_26", "macd_line", "macd_signal", "macd_histogram")


def with_macd(panel: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Add ema_12, ema_26, macd_line, macd_signal and macd_histogram per ticker.

    ``e[0] = x[0]``, ``e[t] = (1 - a) e[t-1] + a x[t]`` with ``a = 2/(span+1)``.
    One ``applyInPandas`` pass per ticker computes all three recurrences; the
    other panel columns ride along, so no join is needed afterwards.  Placed
    right after a ticker window (the clean panel's forward fill) its input is
    already clustered and sorted by ticker and the pass adds no shuffle.
    Close must be non-null (the clean panel guarantees it).

    The per-group function refers to nothing outside itself, so it is
    shipped to Python workers by value and needs no library install there.
    """
    fields = list(panel.schema.fields) + [T.StructField(c, T.DoubleType()) for c in EMA_OUTPUT]
    schema = T.StructType(fields)
    names = schema.fieldNames()

    def ema_pass(pdf):
        pdf = pdf.sort_values("date", kind="mergesort")
        close = pdf["close"].astype("float64")
        fast_e = close.ewm(span=fast, adjust=False).mean()
        slow_e = close.ewm(span=slow, adjust=False).mean()
        line = fast_e - slow_e
        sig = line.ewm(span=signal, adjust=False).mean()
        out = pdf.assign(
            ema_12=fast_e.to_numpy(),
            ema_26=slow_e.to_numpy(),
            macd_line=line.to_numpy(),
            macd_signal=sig.to_numpy(),
            macd_histogram=(line - sig).to_numpy(),
        )
        return out[names]

    return panel.groupBy("ticker").applyInPandas(ema_pass, schema)


def continue_macd(panel: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Fill in the averages of a panel whose first rows of each ticker already have them.

    The last of those rows is all that the averages after it need, so the rest of the ticker's
    history may be absent.  A ticker without such rows starts at its first close.
    """
    names = panel.columns

    def ema_pass(pdf):
        pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
        known = int(pdf["macd_signal"].notna().sum())

        def average(values, column, span):
            start = pdf[column].iloc[known - 1 : known] if known else values.iloc[:0]
            rest = type(values)([*start, *values.iloc[known:]], dtype="float64")
            return rest.ewm(span=span, adjust=False).mean().to_numpy()[len(start) :]

        new = slice(known, None)
        pdf.loc[new, "ema_12"] = average(pdf["close"], "ema_12", fast)
        pdf.loc[new, "ema_26"] = average(pdf["close"], "ema_26", slow)
        pdf.loc[new, "macd_line"] = pdf["ema_12"] - pdf["ema_26"]
        pdf.loc[new, "macd_signal"] = average(pdf["macd_line"], "macd_signal", signal)
        pdf.loc[new, "macd_histogram"] = pdf["macd_line"] - pdf["macd_signal"]
        return pdf[names]

    return panel.groupBy("ticker").applyInPandas(ema_pass, panel.schema)


def with_time_series_features(panel: DataFrame) -> DataFrame:
    """All per-ticker features of the feature matrix on a clean panel.

    The grouped EMA pass needs its input clustered and sorted by ticker.  A
    clean panel computed in the same plan already is (its forward fill is a
    ticker window), so the pass adds no shuffle there; a panel that already
    carries the EMA columns (a stored clean stage) skips it.  Python sees
    only the narrow panel columns, never the window outputs.
    """
    if "macd_histogram" not in panel.columns:
        panel = with_macd(panel)
    return (
        panel.transform(with_log_return)
        .transform(with_forward_return)
        .transform(with_price_to_sma)
        .transform(with_volatility)
        .transform(with_rsi)
        .transform(with_lagged_returns)
        .transform(with_obv_signal)
        .transform(with_bollinger_width)
    )
