"""SQL statements (DuckDB dialect) of the expected results of the signal and backtest jobs,
over the landed tables registered as views under their names.  Tests compare
the Spark jobs with them."""

from sentibar.plans.news_sql import (CURRENT_NEWS_SQL, DAILY_SENTIMENT_SQL, FEED_DAILY_SENTIMENT_SQL,
                                     daily_aggregates_sql, daily_full_sql, daily_sentiment_sql)
from sentibar.plans.prices_sql import CLEAN_BARS_SQL, SERIES_SQL

CURRENT_SIGNALS_SQL = """
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, model, date
                       ORDER BY issued_at DESC, signal_id DESC) AS rn,
    count(*) OVER (PARTITION BY symbol, model, date) AS n
  FROM model_signals)
SELECT symbol, model, date, predicted_signal, signal_id, issued_at,
       (n - 1)::BIGINT AS restatements
FROM ranked WHERE rn = 1
"""

SIGNAL_BARS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}), cur AS ({CURRENT_SIGNALS_SQL})
SELECT c.symbol, c.model, c.date, c.predicted_signal, b.close, b.high, b.low
FROM cur c JOIN clean b ON b.symbol = c.symbol AND b.date = c.date
"""

SIGNAL_MARKERS_SQL = f"""
WITH sb AS ({SIGNAL_BARS_SQL})
SELECT symbol, model, date, CASE WHEN predicted_signal = 1 THEN 'buy' ELSE 'sell' END AS side,
  CASE WHEN predicted_signal = 1 THEN low * 0.99 ELSE high * 1.01 END AS marker_price
FROM sb WHERE predicted_signal IN (1, -1)
"""

LEDGER_SQL = f"""
WITH sb AS ({SIGNAL_BARS_SQL}),
series AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY symbol, model) AS n FROM sb) WHERE n >= 2),
r AS (
  SELECT *,
    coalesce(CASE WHEN close > 0 AND lead(close) OVER w > 0
                  THEN ln(lead(close) OVER w / close) END, 0.0) AS returns,
    CASE WHEN row_number() OVER w = 1 THEN 1
         WHEN predicted_signal IS NOT DISTINCT FROM lag(predicted_signal) OVER w THEN 0
         ELSE 1 END AS trades
  FROM series
  WINDOW w AS (PARTITION BY symbol, model ORDER BY date)),
s AS (
  SELECT *, coalesce(predicted_signal * returns, 0.0) AS strategy_returns FROM r),
c AS (
  SELECT *, strategy_returns - trades * 0.001 AS strategy_returns_tc,
    sum(returns) OVER run AS cum_returns,
    sum(strategy_returns) OVER run AS cum_strategy_returns,
    sum(strategy_returns - trades * 0.001) OVER run AS cum_tc
  FROM s
  WINDOW run AS (PARTITION BY symbol, model ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
e AS (
  SELECT *, exp(cum_returns) AS accum_buy_and_hold,
    exp(cum_strategy_returns) AS accum_strategy_returns,
    exp(cum_tc) AS accum_strategy_returns_tc
  FROM c)
SELECT symbol, model, date, close, predicted_signal, returns, strategy_returns, cum_returns,
  cum_strategy_returns, accum_buy_and_hold, accum_strategy_returns, trades::INTEGER AS trades,
  strategy_returns_tc, accum_strategy_returns_tc,
  accum_strategy_returns / max(accum_strategy_returns) OVER (PARTITION BY symbol, model
    ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
FROM e
"""

METRICS_SQL = f"""
WITH l AS ({LEDGER_SQL}),
a AS (
  SELECT symbol, model,
    count_if(strategy_returns > 0)::BIGINT AS winning_trades,
    count_if(strategy_returns < 0)::BIGINT AS losing_trades,
    avg(strategy_returns - (pow(1.02, 1.0 / 252) - 1)) AS mx,
    stddev_samp(strategy_returns - (pow(1.02, 1.0 / 252) - 1)) AS sx,
    min(drawdown) AS max_drawdown,
    arg_max(accum_strategy_returns, date) - 1 AS final_return,
    arg_max(accum_strategy_returns_tc, date) - 1 AS final_return_tc,
    arg_max(accum_buy_and_hold, date) - 1 AS buy_hold_return,
    count(*)::BIGINT AS days
  FROM l GROUP BY symbol, model)
SELECT symbol, model,
  CASE WHEN losing_trades > 0 THEN winning_trades / losing_trades
       ELSE 'Infinity'::DOUBLE END AS win_loss_ratio,
  CASE WHEN sx <> 0 THEN sqrt(252) * mx / sx END AS sharpe_ratio,
  max_drawdown,
  (winning_trades + losing_trades)::BIGINT AS total_trades,
  winning_trades, losing_trades,
  CASE WHEN winning_trades + losing_trades > 0
       THEN winning_trades / (winning_trades + losing_trades) ELSE 0.0 END AS win_rate,
  final_return, final_return_tc, buy_hold_return,
  final_return_tc - buy_hold_return AS outperformance
FROM a
"""


def _from_ledger(columns: str) -> str:
    return f"WITH l AS ({LEDGER_SQL})\nSELECT symbol, model, date, {columns} FROM l"


FORWARD_LOG_RETURN_SQL = _from_ledger("close, returns")
STRATEGY_RETURNS_SQL = _from_ledger("predicted_signal, strategy_returns")
TRADE_FLAGS_SQL = _from_ledger("trades")
EQUITY_CURVES_SQL = _from_ledger(
    "cum_returns, cum_strategy_returns, accum_buy_and_hold, accum_strategy_returns")
NET_EQUITY_CURVE_SQL = _from_ledger("strategy_returns_tc, accum_strategy_returns_tc")
DRAWDOWN_SQL = _from_ledger("drawdown")


def _from_metrics(columns: str) -> str:
    return f"WITH m AS ({METRICS_SQL})\nSELECT symbol, model, {columns} FROM m"


WIN_LOSS_STATS_SQL = _from_metrics(
    "winning_trades, losing_trades, total_trades, win_loss_ratio, win_rate")
SHARPE_RATIO_SQL = _from_metrics("sharpe_ratio")
BENCHMARK_OUTPERFORMANCE_SQL = _from_metrics("buy_hold_return, outperformance")

MAX_DRAWDOWN_SQL = f"""
WITH l AS ({LEDGER_SQL})
SELECT symbol, model, min(drawdown) AS max_drawdown,
       min(date) FILTER (WHERE drawdown <= m + 1e-12 * abs(m)) AS trough_date
FROM (SELECT *, min(drawdown) OVER (PARTITION BY symbol, model) AS m FROM l)
GROUP BY symbol, model
"""

FINAL_RETURNS_SQL = f"""
WITH l AS ({LEDGER_SQL})
SELECT symbol, model, count(*)::BIGINT AS days,
       arg_max(accum_strategy_returns, date) - 1 AS final_return,
       arg_max(accum_strategy_returns_tc, date) - 1 AS final_return_tc
FROM l GROUP BY symbol, model
"""


SENTIMENT_OVERRIDE_SQL = f"""
WITH sb AS ({SIGNAL_BARS_SQL}),
series AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY symbol, model) AS n FROM sb) WHERE n >= 2),
daily AS ({DAILY_SENTIMENT_SQL}),
s AS (
  SELECT series.symbol, series.model, series.date, series.predicted_signal,
         coalesce(daily.sentiment_score, 0.0) AS sentiment_score
  FROM series LEFT JOIN daily ON daily.symbol = series.symbol AND daily.date = series.date),
a AS (
  SELECT *, CASE WHEN sentiment_score < -10 THEN -1 WHEN sentiment_score > 10 THEN 1
                 ELSE predicted_signal END AS adjusted_signal
  FROM s)
SELECT symbol, model, date, predicted_signal, sentiment_score, adjusted_signal,
       adjusted_signal IS DISTINCT FROM predicted_signal AS changed
FROM a
"""


def _backtest_sql(series: str, keys: str) -> str:
    """Ledger and metrics over ``series`` (columns: keys, date, close, signal)."""
    return f"""
WITH series AS ({series}),
r AS (
  SELECT *,
    coalesce(CASE WHEN close > 0 AND lead(close) OVER w > 0
                  THEN ln(lead(close) OVER w / close) END, 0.0) AS returns,
    CASE WHEN row_number() OVER w = 1 THEN 1
         WHEN signal IS NOT DISTINCT FROM lag(signal) OVER w THEN 0 ELSE 1 END AS trades
  FROM series WINDOW w AS (PARTITION BY {keys} ORDER BY date)),
s AS (SELECT *, coalesce(signal * returns, 0.0) AS strategy_returns FROM r),
c AS (
  SELECT *,
    exp(sum(strategy_returns) OVER run) AS eq,
    exp(sum(strategy_returns - trades * 0.001) OVER run) AS eq_tc,
    exp(sum(returns) OVER run) AS bh
  FROM s WINDOW run AS (PARTITION BY {keys} ORDER BY date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (
  SELECT *, eq / max(eq) OVER (PARTITION BY {keys} ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
  FROM c)
SELECT {keys},
  CASE WHEN count_if(strategy_returns < 0) > 0
       THEN count_if(strategy_returns > 0) / count_if(strategy_returns < 0)
       ELSE 'Infinity'::DOUBLE END AS win_loss_ratio,
  CASE WHEN stddev_samp(strategy_returns - (pow(1.02, 1.0 / 252) - 1)) <> 0
       THEN sqrt(252) * avg(strategy_returns - (pow(1.02, 1.0 / 252) - 1))
            / stddev_samp(strategy_returns - (pow(1.02, 1.0 / 252) - 1)) END AS sharpe_ratio,
  min(dd) AS max_drawdown,
  (count_if(strategy_returns > 0) + count_if(strategy_returns < 0))::BIGINT AS total_trades,
  count_if(strategy_returns > 0)::BIGINT AS winning_trades,
  count_if(strategy_returns < 0)::BIGINT AS losing_trades,
  CASE WHEN count_if(strategy_returns > 0) + count_if(strategy_returns < 0) > 0
       THEN count_if(strategy_returns > 0)
            / (count_if(strategy_returns > 0) + count_if(strategy_returns < 0))
       ELSE 0.0 END AS win_rate,
  arg_max(eq, date) - 1 AS final_return,
  arg_max(eq_tc, date) - 1 AS final_return_tc,
  arg_max(bh, date) - 1 AS buy_hold_return,
  arg_max(eq_tc, date) - arg_max(bh, date) AS outperformance,
  count_if(changed)::BIGINT AS changed
FROM d GROUP BY {keys}
"""


def _sweep_series_sql(daily: str) -> str:
    """Signal series under every strategy of the grid, with the scores of ``daily``."""
    return f"""
WITH sb AS ({SIGNAL_BARS_SQL}),
series AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY symbol, model) AS n FROM sb) WHERE n >= 2),
daily AS ({daily}),
s AS (
  SELECT series.*, coalesce(daily.sentiment_score, 0.0) AS score
  FROM series LEFT JOIN daily ON daily.symbol = series.symbol AND daily.date = series.date)
SELECT s.symbol, s.model, g.strategy, s.date, s.close,
  CASE WHEN g.lower IS NOT NULL AND s.score < g.lower THEN -1
       WHEN g.upper IS NOT NULL AND s.score > g.upper THEN 1
       ELSE s.predicted_signal END AS signal,
  (CASE WHEN g.lower IS NOT NULL AND s.score < g.lower THEN -1
        WHEN g.upper IS NOT NULL AND s.score > g.upper THEN 1
        ELSE s.predicted_signal END) IS DISTINCT FROM s.predicted_signal AS changed
FROM s CROSS JOIN override_grid g
"""


SWEEP_SERIES_SQL = _sweep_series_sql(DAILY_SENTIMENT_SQL)

THRESHOLD_SWEEP_SQL = f"""
WITH m AS ({_backtest_sql(SWEEP_SERIES_SQL, "symbol, model, strategy")})
SELECT symbol, model, strategy, changed, win_loss_ratio, sharpe_ratio, max_drawdown,
       total_trades, winning_trades, losing_trades, win_rate, final_return, final_return_tc,
       buy_hold_return, outperformance
FROM m
"""

BEST_STRATEGY_SQL = f"""
WITH m AS ({THRESHOLD_SWEEP_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, model
                                   ORDER BY final_return_tc DESC, strategy ASC) AS rn FROM m)
SELECT b.symbol, b.model, b.strategy AS best_strategy, b.final_return_tc AS best_final_return_tc,
       base.final_return_tc AS base_final_return_tc,
       b.final_return_tc - base.final_return_tc AS improvement
FROM r b LEFT JOIN m base
  ON base.symbol = b.symbol AND base.model = b.model AND base.strategy = 'base'
WHERE b.rn = 1
"""

LEADERBOARD_SQL = f"""
WITH m AS ({THRESHOLD_SWEEP_SQL}),
a AS (
  SELECT model, strategy, count(*)::BIGINT AS symbols,
         avg(final_return_tc) AS mean_final_return_tc, avg(sharpe_ratio) AS mean_sharpe,
         avg(CASE WHEN outperformance > 0 THEN 1.0 ELSE 0.0 END) AS beat_share,
         sum(changed)::BIGINT AS total_changed
  FROM m GROUP BY model, strategy)
SELECT *, (row_number() OVER (PARTITION BY model
                              ORDER BY round(mean_final_return_tc, 12) DESC,
                                       strategy ASC))::INTEGER AS rank
FROM a
"""

_NEWS_ONLY_SERIES = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
daily AS ({DAILY_SENTIMENT_SQL}),
bounds AS (
  SELECT p.symbol, greatest(p.lo, n.lo) AS lo, least(p.hi, n.hi) AS hi
  FROM (SELECT symbol, min(date) AS lo, max(date) AS hi FROM clean GROUP BY symbol) p
  JOIN (SELECT symbol, min(date) AS lo, max(date) AS hi FROM daily GROUP BY symbol) n
    ON n.symbol = p.symbol),
bars AS (
  SELECT c.symbol, c.date, c.close FROM clean c JOIN bounds b ON b.symbol = c.symbol
  WHERE b.lo <= b.hi AND c.date BETWEEN b.lo AND b.hi),
s AS (
  SELECT bars.*, coalesce(daily.sentiment_score, 0.0) AS score
  FROM bars LEFT JOIN daily ON daily.symbol = bars.symbol AND daily.date = bars.date)
SELECT * FROM (
  SELECT symbol, date, close,
    CASE WHEN score < -10 THEN -1 WHEN score > 10 THEN 1 ELSE 0 END AS signal,
    false AS changed, count(*) OVER (PARTITION BY symbol) AS n
  FROM s) WHERE n >= 2
"""

NEWS_OVERRIDE_STRATEGY_SQL = f"""
WITH m AS ({_backtest_sql(_NEWS_ONLY_SERIES, "symbol")})
SELECT symbol, win_loss_ratio, sharpe_ratio, max_drawdown, total_trades, winning_trades,
       losing_trades, win_rate, final_return, final_return_tc, buy_hold_return, outperformance
FROM m
"""


_LABEL_PAIRS = f"""
WITH s AS ({SERIES_SQL}), cur AS ({CURRENT_SIGNALS_SQL})
SELECT cur.model, s.label AS truth, cur.predicted_signal AS prediction
FROM cur JOIN s ON s.symbol = cur.symbol AND s.date = cur.date
WHERE s.label IS NOT NULL AND cur.predicted_signal IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
WITH pairs AS ({_LABEL_PAIRS}),
models AS (SELECT DISTINCT model FROM pairs),
grid AS (SELECT model, t.c AS true_label, p.c AS predicted_signal
         FROM models, (VALUES (-1), (0), (1)) t(c), (VALUES (-1), (0), (1)) p(c))
SELECT g.model, g.true_label::INTEGER AS true_label,
       g.predicted_signal::INTEGER AS predicted_signal,
       count(pairs.model)::BIGINT AS count
FROM grid g LEFT JOIN pairs ON pairs.model = g.model AND pairs.truth = g.true_label
  AND pairs.prediction = g.predicted_signal
GROUP BY g.model, g.true_label, g.predicted_signal
"""

_REPORT_PAIRS = f"""
WITH s AS ({SERIES_SQL}), cur AS ({CURRENT_SIGNALS_SQL}), o AS ({SENTIMENT_OVERRIDE_SQL})
SELECT cur.model, 'base' AS variant, s.label AS truth, cur.predicted_signal AS prediction
FROM cur JOIN s ON s.symbol = cur.symbol AND s.date = cur.date
WHERE s.label IS NOT NULL AND cur.predicted_signal IS NOT NULL
UNION ALL
SELECT o.model, 'pm10', s.label, o.adjusted_signal
FROM o JOIN s ON s.symbol = o.symbol AND s.date = o.date
WHERE s.label IS NOT NULL AND o.adjusted_signal IS NOT NULL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH pairs AS ({_REPORT_PAIRS}),
cls AS (SELECT * FROM (VALUES (-1), (0), (1)) t(c)),
keys AS (SELECT model, variant, count(*) AS n,
                count_if(truth = prediction) AS correct FROM pairs GROUP BY model, variant),
per AS (
  SELECT k.model, k.variant, cls.c, k.n,
    count_if(p.truth = cls.c AND p.prediction = cls.c) AS tp,
    count_if(p.prediction = cls.c) AS pred, count_if(p.truth = cls.c) AS tru
  FROM keys k CROSS JOIN cls
  LEFT JOIN pairs p ON p.model = k.model AND p.variant = k.variant
  GROUP BY k.model, k.variant, cls.c, k.n),
m AS (
  SELECT *, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
            CASE WHEN tru > 0 THEN tp / tru ELSE 0.0 END AS recall
  FROM per),
f AS (
  SELECT *, CASE WHEN precision + recall > 0
                 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM m)
SELECT model, variant, c::VARCHAR AS row_label, precision, recall, f1,
       tru::BIGINT AS support FROM f
UNION ALL
SELECT model, variant, 'accuracy', NULL, NULL, correct / n, n::BIGINT FROM keys
UNION ALL
SELECT model, variant, 'macro avg', avg(precision), avg(recall), avg(f1), max(n)::BIGINT
FROM f GROUP BY model, variant
UNION ALL
SELECT model, variant, 'weighted avg', sum(precision * tru) / max(n), sum(recall * tru) / max(n),
       sum(f1 * tru) / max(n), max(n)::BIGINT
FROM f GROUP BY model, variant
"""

LIVE_SIGNAL_OVERRIDE_SQL = f"""
WITH cur AS ({CURRENT_SIGNALS_SQL}), d AS ({FEED_DAILY_SENTIMENT_SQL}),
s AS (
  SELECT cur.symbol, cur.model, cur.date, cur.predicted_signal,
         coalesce(d.sentiment_score, 0.0) AS sentiment_score
  FROM cur LEFT JOIN d ON d.symbol = cur.symbol AND d.date = cur.date)
SELECT *, CASE WHEN sentiment_score < -10 THEN -1 WHEN sentiment_score > 10 THEN 1
               ELSE predicted_signal END AS adjusted_signal
FROM s
"""

DAILY_REFRESH_SQL = f"""
WITH m AS ({THRESHOLD_SWEEP_SQL})
SELECT symbol, model, strategy, final_return, final_return_tc, sharpe_ratio, max_drawdown,
       total_trades
FROM m
"""

SENTIMENT_RETURN_CORRELATION_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}), d AS ({DAILY_SENTIMENT_SQL}),
r AS (
  SELECT symbol, date,
    CASE WHEN close > 0 AND lead(close) OVER w > 0 THEN ln(lead(close) OVER w / close) END
      AS next_return
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)),
j AS (
  SELECT r.symbol, r.next_return, d.sentiment_score FROM r
  JOIN d ON d.symbol = r.symbol AND d.date = r.date
  WHERE r.next_return IS NOT NULL AND d.sentiment_score IS NOT NULL)
SELECT symbol, count(*)::BIGINT AS news_days, corr(sentiment_score, next_return) AS correlation,
       avg(next_return) AS mean_next_return
FROM j GROUP BY symbol
"""

STRATEGY_TURNOVER_SQL = f"""
WITH series AS ({SWEEP_SERIES_SQL}),
r AS (
  SELECT *,
    coalesce(CASE WHEN close > 0 AND lead(close) OVER w > 0
                  THEN ln(lead(close) OVER w / close) END, 0.0) AS returns,
    CASE WHEN row_number() OVER w = 1 THEN 1
         WHEN signal IS NOT DISTINCT FROM lag(signal) OVER w THEN 0 ELSE 1 END AS trades
  FROM series WINDOW w AS (PARTITION BY symbol, model, strategy ORDER BY date)),
c AS (
  SELECT *,
    exp(sum(coalesce(signal * returns, 0.0)) OVER run) AS eq,
    exp(sum(coalesce(signal * returns, 0.0) - trades * 0.001) OVER run) AS eq_tc
  FROM r WINDOW run AS (PARTITION BY symbol, model, strategy ORDER BY date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT symbol, model, strategy, sum(trades)::BIGINT AS position_changes,
       count(*)::BIGINT AS days, sum(trades) * 252.0 / count(*) AS changes_per_year,
       arg_max(eq, date) - arg_max(eq_tc, date) AS cost_drag
FROM c GROUP BY symbol, model, strategy
"""

ROLLING_SHARPE_SQL = f"""
WITH l AS ({LEDGER_SQL}),
w AS (
  SELECT symbol, model, date,
    count(*) OVER r AS n,
    avg(strategy_returns - (pow(1.02, 1.0 / 252) - 1)) OVER r AS m,
    stddev_samp(strategy_returns - (pow(1.02, 1.0 / 252) - 1)) OVER r AS s
  FROM l WINDOW r AS (PARTITION BY symbol, model ORDER BY date
                      ROWS BETWEEN 62 PRECEDING AND CURRENT ROW))
SELECT symbol, model, date, CASE WHEN n = 63 AND s <> 0 THEN sqrt(252) * m / s END
  AS rolling_sharpe
FROM w
"""

SWEEP_ROLLING_SHARPE_SQL = f"""
WITH series AS ({SWEEP_SERIES_SQL}),
r AS (
  SELECT *,
    coalesce(CASE WHEN close > 0 AND lead(close) OVER w > 0
                  THEN ln(lead(close) OVER w / close) END, 0.0) AS returns
  FROM series WINDOW w AS (PARTITION BY symbol, model, strategy ORDER BY date)),
x AS (
  SELECT symbol, model, strategy, date,
    coalesce(signal * returns, 0.0) - (pow(1.02, 1.0 / 252) - 1) AS x
  FROM r),
w AS (
  SELECT symbol, model, strategy, date, count(*) OVER f AS n, avg(x) OVER f AS m,
         stddev_samp(x) OVER f AS s
  FROM x WINDOW f AS (PARTITION BY symbol, model, strategy ORDER BY date
                      ROWS BETWEEN 62 PRECEDING AND CURRENT ROW))
SELECT symbol, model, strategy, date,
  CASE WHEN n = 63 AND s <> 0 THEN sqrt(252) * m / s END AS rolling_sharpe
FROM w
"""

# Current articles dated by their symbol's first close at or after their instant,
# without those up to its first close.
_NEWS_AT_CLOSE = f"""
WITH cur AS ({CURRENT_NEWS_SQL}),
news AS (
  SELECT *, CASE WHEN regexp_full_match(publish_text,
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
    THEN try_cast(publish_text AS TIMESTAMPTZ) END AS instant
  FROM cur),
closes AS (
  SELECT symbol, date, timezone('America/New_York', date + TIME '16:00:00') AS closed,
         row_number() OVER (PARTITION BY symbol ORDER BY date) AS number
  FROM ({CLEAN_BARS_SQL}))
SELECT n.* REPLACE (c.date AS publish_date)
FROM news n ASOF JOIN closes c ON n.symbol = c.symbol AND n.instant <= c.closed
WHERE c.number > 1
"""

ALIGNED_SENTIMENT_SQL = daily_sentiment_sql(daily_full_sql(daily_aggregates_sql(_NEWS_AT_CLOSE)))

CLOSE_ALIGNED_SWEEP_SQL = f"""
WITH aligned AS ({_backtest_sql(_sweep_series_sql(ALIGNED_SENTIMENT_SQL), "symbol, model, strategy")}),
published AS ({_backtest_sql(SWEEP_SERIES_SQL, "symbol, model, strategy")})
SELECT symbol, model, strategy, a.changed, a.final_return_tc AS tradable_return_tc,
       p.final_return_tc AS publish_day_return_tc
FROM aligned a JOIN published p USING (symbol, model, strategy)
"""
