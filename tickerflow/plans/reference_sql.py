r"""Reference statements in DuckDB's dialect that state what the deterministic jobs return.

They run over the landed tables registered as views under their own names
(price_bars, corporate_actions, headlines, story_tickers, universe,
sentiment_lexicon, sentiment_modifiers)
and are used by the test-suite to cross-check the Spark plans on a second
engine.  They favour plainness over speed (the exponential averages fold a
running list, which is quadratic in a ticker's history).  Every division
is guarded with ``nullif`` because DuckDB gives infinity for ``x/0``.
"""

from __future__ import annotations

# White space as Python's str.isspace() defines it, in RE2 syntax.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


CURRENT_BARS_CTE = rf"""
bars AS (
  SELECT ticker, date AS date_text,
         CASE WHEN regexp_full_match(substr(date, 1, 10), '\d{{4}}-\d{{2}}-\d{{2}}')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
         {_nan("open")}, {_nan("high")}, {_nan("low")}, {_nan("close")}, {_nan("adj_close")},
         volume, ingested_at
  FROM price_bars
),
current_bars AS (
  SELECT * FROM bars WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY ingested_at DESC, date_text DESC) = 1
)"""

CLEAN_CTE = CURRENT_BARS_CTE + """,
clean AS (
  SELECT * FROM (
    SELECT ticker, day AS date,
           last_value(open IGNORE NULLS) OVER w AS open,
           last_value(high IGNORE NULLS) OVER w AS high,
           last_value(low IGNORE NULLS) OVER w AS low,
           last_value(close IGNORE NULLS) OVER w AS close,
           coalesce(volume, 0) AS volume
    FROM current_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ) WHERE close IS NOT NULL
)"""

RETURNS_CTE = CLEAN_CTE + """,
ret AS (
  SELECT *,
         CASE WHEN close > 0 AND lag(close) OVER t > 0 THEN ln(close / lag(close) OVER t) END AS log_return
  FROM clean
  WINDOW t AS (PARTITION BY ticker ORDER BY date)
)"""


def _full(agg: str, x: str, n: int) -> str:
    frame = f"(PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({x}) OVER {frame} = {n} THEN {agg}({x}) OVER {frame} END"


def _ema(x: str, span: int) -> str:
    a = f"(2.0::DOUBLE / {span + 1})"
    running = "(PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return f"list_reduce(list({x}) OVER {running}, lambda e, v: (1 - {a}) * e + {a} * v)"


def _avg_rank(x: str, part: str) -> str:
    return (
        f"CASE WHEN {x} IS NOT NULL THEN rank() OVER (PARTITION BY {part} ORDER BY {x} ASC NULLS LAST)"
        f" + (count(*) OVER (PARTITION BY {part}, {x}) - 1) / 2.0 END"
    )


# Every per-ticker and cross-sectional column of the feature matrix, on all clean rows.
FEATURE_ROWS_CTE = RETURNS_CTE + f""",
lvl1 AS (
  SELECT *,
         lead(log_return) OVER t AS target_fwd_return,
         lag(log_return, 1) OVER t AS return_lag1,
         lag(log_return, 2) OVER t AS return_lag2,
         lag(log_return, 3) OVER t AS return_lag3,
         coalesce(close - lag(close) OVER t, 0) AS delta,
         volume * sign(close - lag(close) OVER t) AS step,
         {_full("avg", "close", 20)} AS sma_20,
         {_full("stddev_samp", "close", 20)} AS std_20,
         {_full("stddev_samp", "log_return", 14)} AS volatility_14d,
         {_ema("close", 12)} AS ema_12,
         {_ema("close", 26)} AS ema_26
  FROM ret
  WINDOW t AS (PARTITION BY ticker ORDER BY date)
),
lvl2 AS (
  SELECT *,
         {_full("avg", "greatest(delta, 0)", 14)} AS gain,
         {_full("avg", "greatest(-delta, 0)", 14)} AS loss,
         CAST(sum(step) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS obv,
         ema_12 - ema_26 AS macd_line
  FROM lvl1
),
lvl3 AS (
  SELECT *,
         {_full("avg", "obv", 20)} AS obv_mean,
         {_full("stddev_samp", "obv", 20)} AS obv_sd,
         {_ema("macd_line", 9)} AS macd_signal
  FROM lvl2
),
feat AS (
  SELECT ticker, date, open, high, low, close, volume, log_return, target_fwd_return,
         close / nullif(sma_20, 0) - 1 AS price_to_sma_20,
         volatility_14d,
         100 * gain / nullif(gain + loss, 0) AS rsi_14,
         return_lag1, return_lag2, return_lag3,
         (obv - obv_mean) / nullif(obv_sd, 0) AS obv_signal,
         macd_line - macd_signal AS macd_histogram,
         ((sma_20 + 2 * std_20) - (sma_20 - 2 * std_20)) / nullif(sma_20, 0) AS bb_width,
         ({_avg_rank("target_fwd_return", "date")}) / count(target_fwd_return) OVER (PARTITION BY date) - 0.5 AS target,
         CASE WHEN count(log_return) OVER (PARTITION BY date) >= 2
              THEN (log_return - avg(log_return) OVER (PARTITION BY date))
                   / nullif(stddev_samp(log_return) OVER (PARTITION BY date), 0) END AS cross_sectional_z
  FROM lvl3
)"""

# ----------------------------------------------------------------- news

STORIES_CTE = rf"""
firsts AS (
  SELECT headline_id, published, title, received_at FROM headlines
  QUALIFY row_number() OVER (PARTITION BY headline_id ORDER BY received_at) = 1
),
trimmed AS (
  SELECT *, regexp_replace(published, '^{_WS}+|{_WS}+$', '', 'g') AS stamp FROM firsts
),
stories AS (
  SELECT headline_id, title,
         CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d{{2}}-\d{{2}}(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:[+-]\d{{2}}:\d{{2}}|Z)?)?')
              THEN CAST(try_strptime(substr(stamp, 1, 10), '%Y-%m-%d') AS DATE) END AS date
  FROM trimmed
),
validated AS (
  SELECT *, CASE WHEN date IS NULL THEN 'bad_date'
                 WHEN title IS NULL OR title = '' THEN 'no_title' END AS reason
  FROM stories
),
clean_headlines AS (
  SELECT headline_id, date, title FROM validated WHERE reason IS NULL
)"""


def _kind_at(offset: int) -> str:
    return f"(CASE WHEN i - {offset} >= 1 THEN kinds[i - {offset}] END)"


_SHIFT = " + ".join(
    f"(CASE WHEN {_kind_at(d)} = 'booster' THEN 0.293::DOUBLE * {s}::DOUBLE "
    f"WHEN {_kind_at(d)} = 'dampener' THEN -0.293::DOUBLE * {s}::DOUBLE ELSE 0.0::DOUBLE END)"
    for d, s in ((1, "1.0"), (2, "0.95"), (3, "0.9"))
)
_NEG = " OR ".join(f"coalesce({_kind_at(d)} = 'negator', false)" for d in (1, 2, 3))

SCORED_CTE = STORIES_CTE + rf""",
lex AS (SELECT map(list(token), list(valence)) AS lex_map FROM sentiment_lexicon),
mods AS (SELECT map(list(token), list(kind)) AS mod_map FROM sentiment_modifiers),
tok AS (
  SELECT headline_id, date, title,
         list_filter(
           list_transform(regexp_split_to_array(title, '{_WS}+'),
                          lambda p: regexp_replace(p, '^[^\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+$', '', 'g')),
           lambda p: length(p) >= 2) AS tokens
  FROM clean_headlines
),
arr AS (
  SELECT tok.*,
         list_transform(tokens, lambda t: lex_map[lower(t)]) AS vals,
         list_transform(tokens, lambda t: mod_map[lower(t)]) AS kinds,
         list_transform(tokens, lambda t: t = upper(t) AND t <> lower(t)) AS caps
  FROM tok, lex, mods
),
flags AS (
  SELECT *,
         coalesce(list_bool_or(caps), false) AND coalesce(list_bool_or(list_transform(caps, lambda c: NOT c)), false) AS cap_diff,
         coalesce(list_position(kinds, 'contrast'), 0) AS contrast
  FROM arr
),
shifts AS (
  SELECT *,
         list_transform(vals, lambda v, i: (CASE WHEN cap_diff AND caps[i] THEN 0.733::DOUBLE ELSE 0.0::DOUBLE END) + {_SHIFT}) AS shift,
         list_transform(vals, lambda v, i: {_NEG}) AS neg
  FROM flags
),
contrib AS (
  SELECT *,
         list_filter(list_transform(vals, lambda v, i:
           CASE WHEN v IS NULL THEN NULL ELSE
             (CASE WHEN neg[i] THEN (v + sign(v) * shift[i]) * -0.74::DOUBLE ELSE v + sign(v) * shift[i] END)
           END), lambda x: x IS NOT NULL) AS c1,
         list_filter(list_transform(vals, lambda v, i:
           CASE WHEN v IS NULL THEN NULL
                WHEN contrast > 0 AND i < contrast THEN 1 WHEN contrast > 0 AND i > contrast THEN 2 ELSE 0 END),
           lambda x: x IS NOT NULL) AS side
  FROM shifts
),
summed AS (
  SELECT headline_id, date, title, len(c1) AS n_lex,
         CASE WHEN len(c1) = 0 THEN 0.0::DOUBLE ELSE list_reduce(
           list_transform(c1, lambda x, i: CASE side[i] WHEN 1 THEN x * 0.5::DOUBLE WHEN 2 THEN x * 1.5::DOUBLE ELSE x END),
           lambda a, x: a + x) END AS s,
         least(length(title) - length(replace(title, '!', '')), 4) AS bangs,
         length(title) - length(replace(title, '?', '')) AS questions
  FROM contrib
),
amped AS (
  SELECT *, bangs * 0.292::DOUBLE
            + CASE WHEN questions > 3 THEN 0.96::DOUBLE WHEN questions > 1 THEN questions * 0.18::DOUBLE ELSE 0.0::DOUBLE END AS amp
  FROM summed
),
scored AS (
  SELECT headline_id, date, title,
         CASE WHEN n_lex = 0 THEN 0.0::DOUBLE ELSE round_even(s2 / sqrt(s2 * s2 + 15.0), 4) END AS score
  FROM (SELECT *, CASE WHEN s > 0 THEN s + amp WHEN s < 0 THEN s - amp ELSE s END AS s2 FROM amped)
)"""

MACRO_CTE = SCORED_CTE + """,
daily_news AS (
  SELECT date, avg(score) AS macro_sentiment, count(*) AS macro_news_volume
  FROM scored WHERE date BETWEEN DATE '2020-01-31' AND DATE '2024-12-30' GROUP BY date
),
macro AS (
  SELECT date, macro_sentiment, macro_news_volume, macro_sentiment_3d FROM (
    SELECT *, avg(macro_sentiment) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS macro_sentiment_3d,
           row_number() OVER (ORDER BY date) AS n
    FROM daily_news
  ) WHERE n >= 3
)"""

FEATURE_MATRIX_CTE = FEATURE_ROWS_CTE + "," + MACRO_CTE.lstrip() + """,
fm AS (
  SELECT f.ticker, f.date, f.open, f.high, f.low, f.close, f.volume,
         coalesce(m.macro_sentiment, 0.0) AS macro_sentiment,
         coalesce(m.macro_news_volume, 0) AS macro_news_volume,
         coalesce(m.macro_sentiment_3d, 0.0) AS macro_sentiment_3d,
         f.log_return, f.target_fwd_return, f.target, f.price_to_sma_20, f.volatility_14d, f.rsi_14,
         f.return_lag1, f.return_lag2, f.return_lag3, f.obv_signal, f.macd_histogram, f.bb_width,
         f.cross_sectional_z,
         coalesce(m.macro_sentiment, 0.0) * f.volatility_14d AS sentiment_x_vol,
         coalesce(m.macro_sentiment, 0.0) * f.cross_sectional_z AS sentiment_x_zscore,
         coalesce(m.macro_sentiment, 0.0) * f.price_to_sma_20 AS sentiment_x_sma
  FROM feat f LEFT JOIN macro m ON f.date = m.date
),
matrix AS (
  SELECT * FROM fm
  WHERE COLUMNS(*) IS NOT NULL
)"""

FEATURE_COLUMNS = (
    "macro_sentiment, macro_news_volume, macro_sentiment_3d, price_to_sma_20, volatility_14d, rsi_14, "
    "return_lag1, return_lag2, return_lag3, obv_signal, macd_histogram, bb_width, cross_sectional_z, "
    "sentiment_x_vol, sentiment_x_zscore, sentiment_x_sma"
)

SAMPLE_CTE = RETURNS_CTE + """,
sample AS (
  SELECT ticker, date, log_return AS r FROM ret
  WHERE log_return IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
),
pooled AS (
  SELECT ticker AS grp, date, r FROM sample
  UNION ALL
  SELECT NULL AS grp, date, r FROM sample
)"""

# ------------------------------------------------------------------ queries

CLEAN_PANEL = f"WITH {CLEAN_CTE}\nSELECT ticker, date, open, high, low, close, volume FROM clean"

UPSERT_BARS = f"""WITH {CURRENT_BARS_CTE}
SELECT ticker, day AS date, open, high, low, close, adj_close, volume, ingested_at FROM current_bars"""

INGEST_BARS = f"""WITH {CURRENT_BARS_CTE}
SELECT ticker, day AS date, open, high, low, close, adj_close, volume, ingested_at FROM current_bars
WHERE ticker IN (SELECT ticker FROM universe)
  AND day >= DATE '2020-01-01' AND day < DATE '2025-01-01'"""

PANEL_QUALITY_REPORT = f"""WITH {CURRENT_BARS_CTE},
raw AS (
  SELECT ticker, count(*) AS raw_rows FROM price_bars GROUP BY ticker
),
dist AS (
  SELECT ticker, count(*) AS distinct_rows FROM (
    SELECT DISTINCT ticker, date_text, open, high, low, close, adj_close, volume, ingested_at FROM bars
  ) GROUP BY ticker
),
per_day AS (
  SELECT b.ticker, b.day, count(DISTINCT b.ingested_at) AS deliveries, c.close IS NOT NULL AS priced
  FROM bars b JOIN current_bars c ON b.ticker = c.ticker AND b.day = c.day
  WHERE b.day IS NOT NULL GROUP BY b.ticker, b.day, c.close
),
firsts AS (
  SELECT *, min(CASE WHEN priced THEN day END) OVER (PARTITION BY ticker) AS first_priced FROM per_day
),
agg AS (
  SELECT ticker, count(*) AS days,
         count(*) FILTER (WHERE deliveries >= 2) AS revised_days,
         count(*) FILTER (WHERE NOT priced) AS null_close_days,
         count(*) FILTER (WHERE first_priced IS NULL OR day < first_priced) AS leading_dropped,
         min(first_priced) AS first_date,
         max(CASE WHEN day >= first_priced THEN day END) AS last_date
  FROM firsts GROUP BY ticker
)
SELECT r.ticker, r.raw_rows, r.raw_rows - d.distinct_rows AS repeated_rows,
       coalesce(a.days, 0) AS days, coalesce(a.revised_days, 0) AS revised_days,
       coalesce(a.null_close_days, 0) AS null_close_days, coalesce(a.leading_dropped, 0) AS leading_dropped,
       coalesce(a.days, 0) - coalesce(a.leading_dropped, 0) AS clean_rows,
       a.first_date, a.last_date,
       r.ticker IN (SELECT ticker FROM universe) AS in_universe
FROM raw r JOIN dist d USING (ticker) LEFT JOIN agg a USING (ticker)"""

UNIVERSE_COVERAGE = f"""WITH {CLEAN_CTE},
per AS (
  SELECT c.ticker, count(*) AS bar_days, min(c.date) AS first_bar_date, max(c.date) AS last_bar_date,
         count(*) FILTER (WHERE c.date < u.listed_on OR (u.delisted_on IS NOT NULL AND c.date > u.delisted_on)) AS outside
  FROM clean c LEFT JOIN universe u ON c.ticker = u.ticker GROUP BY c.ticker
),
names AS (
  SELECT ticker FROM price_bars UNION SELECT ticker FROM universe
)
SELECT n.ticker,
       n.ticker IN (SELECT ticker FROM universe) AS in_universe,
       coalesce(p.bar_days, 0) AS bar_days, p.first_bar_date, p.last_bar_date,
       CASE WHEN n.ticker IN (SELECT ticker FROM universe) THEN coalesce(p.outside, 0) END AS outside_listing,
       CASE WHEN n.ticker IN (SELECT ticker FROM universe) AND coalesce(p.bar_days, 0) = 0 THEN 'no_bars'
            WHEN n.ticker NOT IN (SELECT ticker FROM universe) THEN 'not_in_universe' ELSE 'ok' END AS status
FROM names n LEFT JOIN per p USING (ticker)"""

LOG_RETURN = f"WITH {RETURNS_CTE}\nSELECT ticker, date, log_return FROM ret"

FORWARD_RETURN = f"""WITH {RETURNS_CTE}
SELECT ticker, date, lead(log_return) OVER (PARTITION BY ticker ORDER BY date) AS target_fwd_return FROM ret"""

LAGGED_RETURNS = f"""WITH {RETURNS_CTE}
SELECT ticker, date,
       lag(log_return, 1) OVER t AS return_lag1,
       lag(log_return, 2) OVER t AS return_lag2,
       lag(log_return, 3) OVER t AS return_lag3
FROM ret WINDOW t AS (PARTITION BY ticker ORDER BY date)"""

PRICE_TO_SMA = f"""WITH {CLEAN_CTE}
SELECT ticker, date, sma_20, close / nullif(sma_20, 0) - 1 AS price_to_sma_20
FROM (SELECT *, {_full("avg", "close", 20)} AS sma_20 FROM clean)"""

ROLLING_VOLATILITY = f"""WITH {RETURNS_CTE}
SELECT ticker, date, {_full("stddev_samp", "log_return", 14)} AS volatility_14d FROM ret"""

RSI = f"""WITH {CLEAN_CTE}
SELECT ticker, date, 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM (
  SELECT *, {_full("avg", "greatest(delta, 0)", 14)} AS gain, {_full("avg", "greatest(-delta, 0)", 14)} AS loss
  FROM (SELECT *, coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) AS delta FROM clean)
)"""

OBV_SIGNAL = f"""WITH {CLEAN_CTE}
SELECT ticker, date, obv, (obv - {_full("avg", "obv", 20)}) / nullif({_full("stddev_samp", "obv", 20)}, 0) AS obv_signal
FROM (
  SELECT *, CAST(sum(step) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS obv
  FROM (SELECT *, volume * sign(close - lag(close) OVER (PARTITION BY ticker ORDER BY date)) AS step FROM clean)
)"""

EMA = f"""WITH {CLEAN_CTE}
SELECT ticker, date, {_ema("close", 12)} AS ema_12, {_ema("close", 26)} AS ema_26 FROM clean"""

MACD = f"""WITH {CLEAN_CTE}
SELECT ticker, date, macd_line, macd_signal, macd_line - macd_signal AS macd_histogram FROM (
  SELECT *, {_ema("macd_line", 9)} AS macd_signal FROM (
    SELECT ticker, date, {_ema("close", 12)} - {_ema("close", 26)} AS macd_line FROM clean
  )
)"""

BOLLINGER_WIDTH = f"""WITH {CLEAN_CTE}
SELECT ticker, date, ((m + 2 * sd) - (m - 2 * sd)) / nullif(m, 0) AS bb_width FROM (
  SELECT *, {_full("avg", "close", 20)} AS m, {_full("stddev_samp", "close", 20)} AS sd FROM clean
)"""

RANK_TARGET = f"""WITH {RETURNS_CTE}
SELECT ticker, date, target_fwd_return,
       ({_avg_rank("target_fwd_return", "date")}) / count(target_fwd_return) OVER (PARTITION BY date) - 0.5 AS target
FROM (SELECT *, lead(log_return) OVER (PARTITION BY ticker ORDER BY date) AS target_fwd_return FROM ret)"""

CROSS_SECTIONAL_Z = f"""WITH {RETURNS_CTE}
SELECT ticker, date,
       CASE WHEN count(log_return) OVER d >= 2
            THEN (log_return - avg(log_return) OVER d) / nullif(stddev_samp(log_return) OVER d, 0) END AS cross_sectional_z
FROM ret WINDOW d AS (PARTITION BY date)"""

CLEAN_HEADLINES = f"WITH {STORIES_CTE}\nSELECT headline_id, date, title FROM clean_headlines"

HEADLINE_QUALITY_REPORT = f"""WITH {STORIES_CTE}
SELECT (SELECT count(*) FROM headlines) AS raw_rows,
       (SELECT count(*) FROM headlines) - count(*) AS repeated_ids,
       count(*) AS stories,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'no_title') AS no_title,
       count(*) FILTER (WHERE reason IS NULL) AS clean,
       count(*) FILTER (WHERE reason IS NULL AND date BETWEEN DATE '2020-01-31' AND DATE '2024-12-30') AS in_range,
       count(DISTINCT date) FILTER (WHERE reason IS NULL AND date BETWEEN DATE '2020-01-31' AND DATE '2024-12-30') AS news_days
FROM validated"""

HEADLINE_SENTIMENT = f"WITH {SCORED_CTE}\nSELECT headline_id, score FROM scored"

DAILY_SENTIMENT = f"""WITH {SCORED_CTE}
SELECT date, avg(score) AS mean_score, count(*) AS headlines FROM scored GROUP BY date"""

MACRO_SENTIMENT = f"WITH {MACRO_CTE}\nSELECT date, macro_sentiment, macro_news_volume, macro_sentiment_3d FROM macro"

FEATURE_MATRIX = f"WITH {FEATURE_MATRIX_CTE}\nSELECT * FROM matrix"

# Refreshing a freshly built matrix with the same daily sentiment changes nothing.
REFRESH_SENTIMENT = FEATURE_MATRIX

SENTIMENT_MERGE_AUDIT = (
    "WITH " + CLEAN_CTE + "," + MACRO_CTE.lstrip() + """,
joined AS (SELECT c.date, m.date AS m_date FROM clean c LEFT JOIN macro m ON c.date = m.date)
SELECT (SELECT count(*) FROM clean) AS rows_before,
       count(*) AS rows_after,
       (SELECT count(*) FROM clean) = count(*) AS stable,
       count(*) FILTER (WHERE m_date IS NULL) AS unmatched_rows,
       100 - 100.0 * count(*) FILTER (WHERE m_date IS NULL) / count(*) AS match_rate,
       100 - 100.0 * count(*) FILTER (WHERE m_date IS NULL) / count(*) < 80 AS low_coverage
FROM joined"""
)

SPOT_CHECK = f"""WITH {FEATURE_MATRIX_CTE}
SELECT date, close, macro_sentiment FROM matrix
WHERE ticker = (SELECT min(ticker) FROM matrix)
ORDER BY date LIMIT 3"""

TRADING_CALENDAR = f"""WITH {FEATURE_MATRIX_CTE}
SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS date_idx FROM (SELECT DISTINCT date FROM matrix)"""

_CALENDAR_CTE = FEATURE_MATRIX_CTE + """,
calendar AS (
  SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS date_idx FROM (SELECT DISTINCT date FROM matrix)
),
folds AS (
  SELECT CAST((c.date_idx - 504) // 60 AS INTEGER) AS fold,
         s.date AS train_start, e.date AS train_end, c.date AS test_start, t.date AS test_end
  FROM calendar c
  JOIN calendar s ON s.date_idx = c.date_idx - 504
  JOIN calendar e ON e.date_idx = c.date_idx - 2
  JOIN calendar t ON t.date_idx = least(c.date_idx + 59, (SELECT max(date_idx) FROM calendar))
  WHERE c.date_idx >= 504 AND (c.date_idx - 504) % 60 = 0
)"""

WALK_FORWARD_FOLDS = f"WITH {_CALENDAR_CTE}\nSELECT * FROM folds"

ASSIGN_FOLDS = f"""WITH {_CALENDAR_CTE}
SELECT m.ticker, m.date, f.fold, 'train' AS role FROM matrix m JOIN folds f ON m.date BETWEEN f.train_start AND f.train_end
UNION ALL
SELECT m.ticker, m.date, f.fold, 'test' AS role FROM matrix m JOIN folds f ON m.date BETWEEN f.test_start AND f.test_end"""

def _rank_corr_sums(x: str, y: str) -> str:
    """Exact sums of doubled average ranks, for a rank correlation with an exact sign."""
    a, b = f"CAST(2 * {x} AS HUGEINT)", f"CAST(2 * {y} AS HUGEINT)"
    return (
        f"count(*) AS n, sum({a}) AS sa, sum({b}) AS sb, sum({a} * {b}) AS sab, "
        f"sum({a} * {a}) AS saa, sum({b} * {b}) AS sbb"
    )


_RANK_CORR = (
    "CASE WHEN n >= 2 AND n * saa - sa * sa > 0 AND n * sbb - sb * sb > 0 "
    "THEN CAST(n * sab - sa * sb AS DOUBLE) / sqrt(CAST(n * saa - sa * sa AS DOUBLE) * CAST(n * sbb - sb * sb AS DOUBLE)) END"
)


FEATURE_IC = f"""WITH {FEATURE_MATRIX_CTE},
long AS (
  UNPIVOT (SELECT date, target, {FEATURE_COLUMNS} FROM (
    SELECT * REPLACE (CAST(macro_news_volume AS DOUBLE) AS macro_news_volume) FROM matrix))
  ON {FEATURE_COLUMNS} INTO NAME feature VALUE value
),
ranked AS (
  SELECT feature, date, {_avg_rank("value", "feature, date")} AS rv, {_avg_rank("target", "feature, date")} AS rt FROM long
),
per_date AS (
  SELECT feature, date, {_rank_corr_sums("rv", "rt")}
  FROM ranked GROUP BY feature, date
),
ic AS (
  SELECT feature, date, {_RANK_CORR} AS ic FROM per_date
)
SELECT feature, count(ic) AS ic_days, avg(ic) AS mean_ic,
       avg(CASE WHEN ic IS NOT NULL THEN CAST(ic > 0 AS DOUBLE) END) AS ic_hit_rate
FROM ic GROUP BY feature"""

# ------------------------------------------------------------- diagnostics

_PICKS = """
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY prediction DESC NULLS LAST, ticker) AS daily_rank
  FROM preds"""

REVERSAL_PORTFOLIO = f"""WITH {RETURNS_CTE},
rows AS (
  SELECT ticker, date,
         lag(log_return) OVER t AS return_lag1,
         lead(log_return) OVER t AS target_fwd_return,
         {_full("stddev_samp", "log_return", 14)} AS volatility_14d
  FROM ret WINDOW t AS (PARTITION BY ticker ORDER BY date)
),
preds AS (
  SELECT *, -return_lag1 AS prediction FROM rows
  WHERE return_lag1 IS NOT NULL AND volatility_14d IS NOT NULL AND target_fwd_return IS NOT NULL
),
picks AS ({_PICKS}
),
weighted AS (
  SELECT *, CASE WHEN daily_rank <= 5 THEN 1.0 / (volatility_14d + 0.000001) ELSE 0.0 END AS inv FROM picks
),
pos AS (
  SELECT *, CASE WHEN sum(inv) OVER (PARTITION BY date) > 0 THEN inv / sum(inv) OVER (PARTITION BY date) ELSE 0.0 END AS position
  FROM weighted
),
daily AS (
  SELECT date, sum(position * target_fwd_return) AS strategy_return, avg(target_fwd_return) AS benchmark_return
  FROM pos GROUP BY date
)
SELECT date, strategy_return, benchmark_return,
       exp(sum(strategy_return) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS strategy_equity,
       exp(sum(benchmark_return) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS benchmark_equity
FROM daily"""

RETURN_CORRELATION = f"""WITH {SAMPLE_CTE},
pairs AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS days,
         covar_samp(a.r, b.r) AS c, stddev_samp(a.r) AS sa, stddev_samp(b.r) AS sb
  FROM sample a JOIN sample b ON a.date = b.date GROUP BY a.ticker, b.ticker
)
SELECT ticker_a, ticker_b,
       CASE WHEN days >= 2 AND sa > 0 AND sb > 0
            THEN CASE WHEN ticker_a = ticker_b THEN 1.0 ELSE greatest(-1.0, least(1.0, c / (sa * sb))) END END AS corr,
       days
FROM pairs"""

RETURN_HISTOGRAM = f"""WITH {SAMPLE_CTE},
stats0 AS (SELECT grp, count(*) AS n, min(r) AS lo0, max(r) AS hi0 FROM pooled GROUP BY grp),
stats AS (
  SELECT grp, n,
         CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN hi0 = lo0 THEN lo0 + 0.5 ELSE hi0 END AS hi
  FROM stats0
),
binned AS (
  SELECT p.grp, least(CAST(floor((p.r - s.lo) / ((s.hi - s.lo) / 100)) AS BIGINT) + 1, 100) AS bin
  FROM pooled p JOIN stats s ON p.grp IS NOT DISTINCT FROM s.grp
),
counts AS (SELECT grp, bin, count(*) AS cnt FROM binned GROUP BY grp, bin),
grid AS (SELECT s.*, b.bin FROM stats s, range(1, 101) b(bin))
SELECT g.grp AS ticker, CAST(g.bin AS INTEGER) AS bin,
       g.lo + (g.bin - 1) * ((g.hi - g.lo) / 100) AS bin_lo,
       g.lo + g.bin * ((g.hi - g.lo) / 100) AS bin_hi,
       coalesce(c.cnt, 0) AS count,
       coalesce(c.cnt, 0) / (g.n * ((g.hi - g.lo) / 100)) AS density
FROM grid g LEFT JOIN counts c ON g.grp IS NOT DISTINCT FROM c.grp AND g.bin = c.bin"""

RETURN_KDE = f"""WITH {SAMPLE_CTE},
stats AS (
  SELECT grp, count(*) AS n, stddev_samp(r) AS s, min(r) AS lo, max(r) AS hi FROM pooled GROUP BY grp
  HAVING count(*) >= 2 AND stddev_samp(r) > 0
),
grid AS (
  SELECT s.*, p.point,
         CASE WHEN p.point = 199 THEN s.hi ELSE s.lo + p.point * ((s.hi - s.lo) / 199) END AS x,
         s.s * pow(s.n, -0.2) AS h
  FROM stats s, range(0, 200) p(point)
)
SELECT g.grp AS ticker, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-(((g.x - p.r) / g.h) * ((g.x - p.r) / g.h)) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN pooled p ON g.grp IS NOT DISTINCT FROM p.grp
GROUP BY g.grp, g.point, g.x, g.n, g.h"""

NORMAL_FIT = f"""WITH {SAMPLE_CTE},
stats AS (
  SELECT count(*) AS n, avg(r) AS mean, stddev_samp(r) AS std, min(r) AS lo, max(r) AS hi FROM sample
),
grid AS (
  SELECT s.*, p.point,
         CASE WHEN p.point = 99 THEN s.hi ELSE s.lo + p.point * ((s.hi - s.lo) / 99) END AS x
  FROM stats s, range(0, 100) p(point)
  WHERE s.n >= 2 AND s.std > 0
)
SELECT CAST(point AS INTEGER) AS point, x,
       exp(-pow(x - mean, 2) / (2 * pow(std, 2))) / (std * sqrt(2 * pi())) AS pdf, mean, std
FROM grid"""

VOLATILITY_ACF = f"""WITH {SAMPLE_CTE},
x AS (
  SELECT ticker, date, abs(r) AS x, row_number() OVER (PARTITION BY ticker ORDER BY date) AS t,
         avg(abs(r)) OVER (PARTITION BY ticker) AS m, count(*) OVER (PARTITION BY ticker) AS n
  FROM sample
),
den AS (SELECT ticker, sum((x - m) * (x - m)) AS den FROM x GROUP BY ticker HAVING sum((x - m) * (x - m)) > 0),
lags AS (SELECT k FROM range(0, 41) l(k)),
num AS (
  SELECT a.ticker, l.k AS lag, a.n, sum((a.x - a.m) * (b.x - b.m)) AS s
  FROM x a JOIN lags l ON l.k <= a.n - 1 JOIN x b ON a.ticker = b.ticker AND b.t = a.t - l.k
  GROUP BY a.ticker, l.k, a.n
),
acf AS (
  SELECT num.ticker, num.lag, num.n, CASE WHEN num.lag = 0 THEN 1.0 ELSE num.s / den.den END AS acf
  FROM num JOIN den USING (ticker)
)
SELECT ticker, CAST(lag AS INTEGER) AS lag, acf,
       CASE WHEN lag = 0 THEN 0.0 ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END)
            OVER (PARTITION BY ticker ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM acf"""

RETURN_MOMENTS = f"""WITH {SAMPLE_CTE},
m AS (SELECT grp, count(*) AS n, avg(r) AS mean, stddev_samp(r) AS std FROM pooled GROUP BY grp),
c AS (
  SELECT p.grp, avg(pow(p.r - m.mean, 2)) AS m2, avg(pow(p.r - m.mean, 3)) AS m3, avg(pow(p.r - m.mean, 4)) AS m4
  FROM pooled p JOIN m ON p.grp IS NOT DISTINCT FROM m.grp GROUP BY p.grp
)
SELECT m.grp AS ticker, m.n, m.mean, CASE WHEN m.n >= 2 THEN m.std END AS std,
       CASE WHEN c.m2 > 0 THEN c.m3 / pow(c.m2, 1.5) END AS skewness,
       CASE WHEN c.m2 > 0 THEN c.m4 / (c.m2 * c.m2) - 3 END AS excess_kurtosis
FROM m JOIN c ON m.grp IS NOT DISTINCT FROM c.grp"""

SENTIMENT_LEAD_LAG = (
    "WITH " + RETURNS_CTE + "," + MACRO_CTE.lstrip() + """,
mkt AS (SELECT date, avg(log_return) AS mkt, row_number() OVER (ORDER BY date) - 1 AS p FROM ret GROUP BY date),
days AS (SELECT mkt.*, macro.macro_sentiment FROM mkt LEFT JOIN macro USING (date)),
lags AS (SELECT k FROM range(-5, 6) l(k)),
pairs AS (
  SELECT l.k AS lag, a.macro_sentiment AS s, b.mkt AS m
  FROM days a CROSS JOIN lags l LEFT JOIN days b ON b.p = a.p + l.k
)
SELECT CAST(lag AS INTEGER) AS lag,
       count(*) FILTER (WHERE s IS NOT NULL AND m IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE s IS NOT NULL AND m IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN m IS NOT NULL THEN s END) > 0 AND stddev_samp(CASE WHEN s IS NOT NULL THEN m END) > 0
            THEN covar_samp(s, m) / (stddev_samp(CASE WHEN m IS NOT NULL THEN s END) * stddev_samp(CASE WHEN s IS NOT NULL THEN m END)) END AS corr
FROM pairs GROUP BY lag"""
)

BAR_HISTORY = f"""WITH {CURRENT_BARS_CTE},
deliveries AS (
  SELECT * FROM bars WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, day, ingested_at ORDER BY date_text DESC) = 1
),
compared AS (
  SELECT *, row(open, high, low, close, adj_close, volume) IS NOT DISTINCT FROM lag(row(open, high, low, close, adj_close, volume)) OVER k AS same
  FROM deliveries WINDOW k AS (PARTITION BY ticker, day ORDER BY ingested_at)
)
SELECT ticker, day AS date, CAST(row_number() OVER k AS INTEGER) AS version, open, high, low, close, adj_close, volume,
       ingested_at AS valid_from, lead(ingested_at) OVER k AS valid_to
FROM compared WHERE NOT same WINDOW k AS (PARTITION BY ticker, day ORDER BY ingested_at)"""

TOTAL_RETURN_PANEL = f"""WITH {RETURNS_CTE},
actions AS (
  SELECT DISTINCT ticker, ex_date, kind, value FROM corporate_actions WHERE value > 0 AND isfinite(value)
),
amounts AS (
  SELECT d.ticker, d.ex_date,
         d.value / coalesce((SELECT product(s.value) FROM actions s WHERE s.kind = 'split' AND s.ticker = d.ticker AND s.ex_date > d.ex_date), 1) AS amount,
         (SELECT max_by(c.close, c.date) FROM clean c WHERE c.ticker = d.ticker AND c.date < d.ex_date) AS base,
         (SELECT count(*) FROM clean c WHERE c.ticker = d.ticker AND c.date >= d.ex_date) AS after
  FROM actions d WHERE d.kind = 'dividend'
),
factors AS (SELECT ticker, ex_date, 1 - amount / base AS factor FROM amounts WHERE amount < base AND after > 0),
adjusted AS (
  SELECT r.ticker, r.date, r.close, r.log_return,
         coalesce((SELECT product(f.factor) FROM factors f WHERE f.ticker = r.ticker AND f.ex_date > r.date), 1) AS adj_factor
  FROM ret r
)
SELECT ticker, date, close, adj_factor, close * adj_factor AS adj_close,
       CASE WHEN log_return IS NOT NULL THEN ln(close * adj_factor / lag(close * adj_factor) OVER (PARTITION BY ticker ORDER BY date)) END AS total_return
FROM adjusted"""

SENTIMENT_BY_PUBLISHER = f"""WITH {SCORED_CTE},
outlets AS (SELECT DISTINCT ON (headline_id) headline_id, publisher FROM headlines ORDER BY headline_id, received_at),
news AS (SELECT date, publisher, score FROM scored JOIN outlets USING (headline_id) WHERE date BETWEEN DATE '2020-01-31' AND DATE '2024-12-30')
SELECT n.date, n.publisher, avg(score) AS mean_score, count(*) AS headlines,
       count(*) / (SELECT count(*) FROM news o WHERE o.date = n.date) AS share,
       (SELECT avg(o.score) FROM news o WHERE o.date = n.date AND o.publisher IS DISTINCT FROM n.publisher) AS others_mean_score
FROM news n GROUP BY n.date, n.publisher"""

TICKER_SENTIMENT = f"""WITH {SCORED_CTE},
tagged AS (
  SELECT ticker, date, avg(score) AS ticker_sentiment, count(*) AS ticker_news_volume
  FROM scored JOIN (SELECT DISTINCT headline_id, ticker FROM story_tickers) USING (headline_id)
  WHERE date BETWEEN DATE '2020-01-31' AND DATE '2024-12-30' GROUP BY ticker, date
)
SELECT ticker, date, ticker_sentiment, ticker_news_volume,
       avg(ticker_sentiment) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ticker_sentiment_3d
FROM tagged QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date) >= 3"""

FEATURE_DRIFT = f"""WITH {_CALENDAR_CTE},
long AS (
  UNPIVOT (SELECT date, {FEATURE_COLUMNS} FROM (
    SELECT * REPLACE (CAST(macro_news_volume AS DOUBLE) AS macro_news_volume) FROM matrix))
  ON {FEATURE_COLUMNS} INTO NAME feature VALUE value
),
sides AS (
  SELECT fold, feature, value + 0.0 AS value, CAST(date <= train_end AS INTEGER) AS train, CAST(date >= test_start AS INTEGER) AS test
  FROM long JOIN folds ON date BETWEEN train_start AND train_end OR date BETWEEN test_start AND test_end
),
shares AS (
  SELECT fold, feature, sum(train) OVER g AS train_rows, sum(test) OVER g AS test_rows, sum(train) OVER v AS train, sum(test) OVER v AS test
  FROM sides WINDOW g AS (PARTITION BY fold, feature), v AS (PARTITION BY fold, feature ORDER BY value)
)
SELECT fold, feature, CAST(train_rows AS BIGINT) AS train_rows, CAST(test_rows AS BIGINT) AS test_rows, max(abs(train / train_rows - test / test_rows)) AS ks
FROM shares GROUP BY fold, feature, train_rows, test_rows"""

REFERENCE_SQL = {
    "bar_history": BAR_HISTORY,
    "total_return_panel": TOTAL_RETURN_PANEL,
    "sentiment_by_publisher": SENTIMENT_BY_PUBLISHER,
    "ticker_sentiment": TICKER_SENTIMENT,
    "feature_drift": FEATURE_DRIFT,
    "ingest_bars": INGEST_BARS,
    "clean_panel": CLEAN_PANEL,
    "upsert_bars": UPSERT_BARS,
    "panel_quality_report": PANEL_QUALITY_REPORT,
    "universe_coverage": UNIVERSE_COVERAGE,
    "log_return": LOG_RETURN,
    "forward_return": FORWARD_RETURN,
    "lagged_returns": LAGGED_RETURNS,
    "price_to_sma": PRICE_TO_SMA,
    "rolling_volatility": ROLLING_VOLATILITY,
    "rsi": RSI,
    "obv_signal": OBV_SIGNAL,
    "ema": EMA,
    "macd": MACD,
    "bollinger_width": BOLLINGER_WIDTH,
    "rank_target": RANK_TARGET,
    "cross_sectional_z": CROSS_SECTIONAL_Z,
    "clean_headlines": CLEAN_HEADLINES,
    "headline_quality_report": HEADLINE_QUALITY_REPORT,
    "headline_sentiment": HEADLINE_SENTIMENT,
    "daily_sentiment": DAILY_SENTIMENT,
    "macro_sentiment": MACRO_SENTIMENT,
    "feature_matrix": FEATURE_MATRIX,
    "refresh_sentiment": REFRESH_SENTIMENT,
    "sentiment_merge_audit": SENTIMENT_MERGE_AUDIT,
    "spot_check": SPOT_CHECK,
    "trading_calendar": TRADING_CALENDAR,
    "walk_forward_folds": WALK_FORWARD_FOLDS,
    "assign_folds": ASSIGN_FOLDS,
    "feature_ic": FEATURE_IC,
    "reversal_portfolio": REVERSAL_PORTFOLIO,
}
