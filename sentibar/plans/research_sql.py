"""SQL statements (DuckDB dialect) of the expected results of the jobs that question a
backtest, over the landed tables registered as views under their names.  They follow
the definitions directly, comparing all rows concerned."""

from sentibar.plans.news_sql import (CURRENT_NEWS_SQL, DELIVERIES_SQL, HEADLINE_PROBABILITIES_SQL,
                                     daily_full_sql, written_date_sql)
from sentibar.plans.prices_sql import CLEAN_BARS_SQL
from sentibar.plans.strategy_sql import (ALIGNED_SENTIMENT_SQL, SENTIMENT_OVERRIDE_SQL,
                                         SWEEP_SERIES_SQL)

_RETURNS = """coalesce(CASE WHEN close > 0 AND lead(close) OVER w > 0
                  THEN ln(lead(close) OVER w / close) END, 0.0)"""

STRATEGY_LUCK_TEST_SQL = f"""
WITH r AS (
  SELECT symbol, model, strategy, coalesce(signal, 0) AS s, {_RETURNS} AS r,
         row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY symbol, model, strategy) AS n
  FROM ({SWEEP_SERIES_SQL}) WINDOW w AS (PARTITION BY symbol, model, strategy ORDER BY date)),
totals AS (
  SELECT a.symbol, a.model, a.strategy, a.n, (b.i - a.i + a.n) % a.n AS k, sum(a.r * b.s) AS total
  FROM r a JOIN r b USING (symbol, model, strategy) GROUP BY ALL),
own AS (SELECT *, max(total) FILTER (WHERE k = 0) OVER (PARTITION BY symbol, model, strategy) AS at0
        FROM totals)
SELECT symbol, model, strategy, n::BIGINT AS days, any_value(at0) AS log_return,
       avg(total) AS shifted_return, count_if(total >= at0 - 1e-9) / n AS luck_share
FROM own GROUP BY symbol, model, strategy, n
"""


def _traded_sql(series: str, keys: str) -> str:
    return f"""
SELECT *, coalesce(signal * returns, 0.0) - trades * 0.001 AS net FROM (
  SELECT *, {_RETURNS} AS returns,
    CASE WHEN row_number() OVER w = 1 THEN 1
         WHEN signal IS NOT DISTINCT FROM lag(signal) OVER w THEN 0 ELSE 1 END AS trades
  FROM ({series}) WINDOW w AS (PARTITION BY {keys} ORDER BY date))
"""


WALK_FORWARD_THRESHOLDS_SQL = f"""
WITH l AS ({_traded_sql(SWEEP_SERIES_SQL, "symbol, model, strategy")}),
months AS (SELECT DISTINCT symbol, model, date_trunc('month', date)::DATE AS month FROM l),
sums AS (
  SELECT m.symbol, m.model, m.month, l.strategy, sum(l.net) AS earned
  FROM months m JOIN l ON l.symbol = m.symbol AND l.model = m.model AND l.date < m.month
  GROUP BY ALL),
best AS (
  SELECT symbol, model, month, min(strategy) AS strategy
  FROM (SELECT *, max(earned) OVER (PARTITION BY symbol, model, month) AS most FROM sums)
  WHERE earned >= most - 1e-9 GROUP BY ALL),
chosen AS (
  SELECT m.*, coalesce(b.strategy, 'base') AS strategy
  FROM months m LEFT JOIN best b USING (symbol, model, month)),
series AS (
  SELECT l.symbol, l.model, l.date, l.close, l.signal, c.month, c.strategy
  FROM l JOIN chosen c ON c.symbol = l.symbol AND c.model = l.model AND c.strategy = l.strategy
    AND c.month = date_trunc('month', l.date)),
t AS (SELECT *, exp(sum(net) OVER (PARTITION BY symbol, model ORDER BY date)) AS equity
      FROM ({_traded_sql("SELECT * FROM series", "symbol, model")})),
b AS (SELECT symbol, model, date, exp(sum(net) OVER (PARTITION BY symbol, model ORDER BY date)) AS equity
      FROM l WHERE strategy = 'base')
SELECT t.symbol, t.model, t.month, any_value(t.strategy) AS strategy,
       arg_max(t.equity, t.date) AS net_equity, arg_max(b.equity, t.date) AS base_equity
FROM t JOIN b USING (symbol, model, date) GROUP BY t.symbol, t.model, t.month
"""

SENTIMENT_SORTED_RETURNS_SQL = f"""
WITH c AS (
  SELECT symbol, date, CASE WHEN close > 0 AND lead(close) OVER w > 0
                            THEN lead(close) OVER w / close - 1 END AS earned
  FROM ({CLEAN_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY date)),
d AS (SELECT a.symbol, a.date, a.sentiment_score AS score, c.earned
      FROM ({ALIGNED_SENTIMENT_SQL}) a JOIN c USING (symbol, date)),
placed AS (
  SELECT a.symbol, a.date, any_value(a.earned) AS earned,
         1 + (5 * (2 * count_if(b.score < a.score) + count_if(b.score = a.score))) // (2 * count(*)) AS g
  FROM d a JOIN d b ON b.date = a.date GROUP BY a.symbol, a.date),
means AS (SELECT date, g, avg(earned) AS earned FROM placed WHERE earned IS NOT NULL GROUP BY date, g),
named AS (
  SELECT g::VARCHAR AS sentiment_group, earned FROM means
  UNION ALL
  SELECT '5-1', h.earned - l.earned FROM means h JOIN means l ON l.date = h.date WHERE h.g = 5 AND l.g = 1)
SELECT sentiment_group, count(*)::BIGINT AS days, avg(earned) AS mean_return,
       CASE WHEN min(earned) < max(earned)
            THEN avg(earned) * sqrt(count(*)) / stddev_samp(earned) END AS t_value
FROM named GROUP BY sentiment_group
"""


def _score_sql(scored: str) -> str:
    """Daily scores of ``scored`` (symbol, date, positive, negative, neutral, label)."""
    return daily_full_sql(f"""
SELECT symbol, date, sum(positive) AS sum_positive, sum(negative) AS sum_negative,
       sum(neutral) AS sum_neutral, count_if(label = 'negative') AS nn,
       count_if(label = 'neutral') AS nu, count_if(label = 'positive') AS np
FROM ({scored}) GROUP BY symbol, date""")


def _of_scorer(scorer: str) -> str:
    return f"SELECT symbol, date, {scorer}.* FROM both_scored"


SCORER_UPGRADE_REPORT_SQL = f"""
WITH cur AS ({CURRENT_NEWS_SQL}),
p AS (SELECT * FROM ({HEADLINE_PROBABILITIES_SQL}) WHERE positive IS NOT NULL),
both_scored AS (
  SELECT c.symbol, c.publish_date AS date,
    {{'positive': a.positive, 'negative': a.negative, 'neutral': a.neutral, 'label': a.label}} AS old,
    {{'positive': b.positive, 'negative': b.negative, 'neutral': b.neutral, 'label': b.label}} AS new
  FROM cur c JOIN p a ON a.article_id = c.article_id AND a.model = 'headline-v1'
             JOIN p b ON b.article_id = c.article_id AND b.model = 'headline-v2'
  WHERE c.publish_date IS NOT NULL),
days AS (
  SELECT o.symbol, o.sentiment_score AS o, n.sentiment_score AS n
  FROM ({_score_sql(_of_scorer("old"))}) o JOIN ({_score_sql(_of_scorer("new"))}) n USING (symbol, date)),
per_day AS (
  SELECT symbol, count(*)::BIGINT AS days, avg(abs(o - n)) AS mean_change,
         count_if((o < -10) <> (n < -10) OR (o > 10) <> (n > 10))::BIGINT AS override_changes
  FROM days GROUP BY symbol)
SELECT symbol, count(*)::BIGINT AS articles, count_if(old.label <> new.label)::BIGINT AS label_changes,
       any_value(d.days) AS days, any_value(d.mean_change) AS mean_change,
       any_value(d.override_changes) AS override_changes
FROM both_scored JOIN per_day d USING (symbol) GROUP BY symbol
"""


def _closed(date: str) -> str:
    return f"timezone('America/New_York', {date} + TIME '16:00:00')"


def _in_time(instant: str, date: str) -> str:
    return f"timezone('UTC', {instant}::TIMESTAMP) <= {_closed(date)}"


# Probabilities of the articles known at the close of the day they were published.
_KNOWN_SCORED = f"""
WITH d AS (SELECT *, {written_date_sql('publish_text')} AS written FROM ({DELIVERIES_SQL})),
days AS (SELECT DISTINCT symbol, article_id, written AS date FROM d WHERE written IS NOT NULL),
known AS (
  SELECT days.*, d.written FROM days JOIN d USING (symbol, article_id)
  WHERE {_in_time('d.delivered_at', 'days.date')}
  QUALIFY row_number() OVER (PARTITION BY symbol, article_id, days.date
    ORDER BY delivered_at DESC, (source = 'feed') DESC, record_id DESC, position) = 1),
l AS (
  SELECT k.symbol, k.article_id, k.date, s.logit_positive::DOUBLE AS lp,
         s.logit_negative::DOUBLE AS ln, s.logit_neutral::DOUBLE AS lu
  FROM known k JOIN article_scores s ON s.article_id = k.article_id AND s.model = 'headline-v1'
  WHERE k.written = k.date AND {_in_time('s.scored_at', 'k.date')}
  QUALIFY row_number() OVER (PARTITION BY k.symbol, k.article_id, k.date ORDER BY s.scored_at DESC) = 1)
SELECT symbol, date, exp(lp) / (exp(lp) + exp(ln) + exp(lu)) AS positive,
       exp(ln) / (exp(lp) + exp(ln) + exp(lu)) AS negative,
       exp(lu) / (exp(lp) + exp(ln) + exp(lu)) AS neutral, NULL AS label
FROM l WHERE isfinite(lp) AND isfinite(ln) AND isfinite(lu)
"""


def _forced(prediction: str, score: str) -> str:
    return f"CASE WHEN {score} < -10 THEN -1 WHEN {score} > 10 THEN 1 ELSE {prediction} END"


LIVE_REPLAY_AUDIT_SQL = f"""
WITH known AS ({_score_sql(_KNOWN_SCORED)}),
issued AS (
  SELECT symbol, model, date, predicted_signal FROM model_signals
  WHERE {_in_time('issued_at', 'date')}
  QUALIFY row_number() OVER (PARTITION BY symbol, model, date ORDER BY issued_at DESC, signal_id DESC) = 1),
s AS (
  SELECT o.symbol, o.model, o.date, o.predicted_signal, o.sentiment_score, o.adjusted_signal,
         i.predicted_signal AS known_prediction, coalesce(k.sentiment_score, 0.0) AS known_score, c.close
  FROM ({SENTIMENT_OVERRIDE_SQL}) o
  LEFT JOIN issued i ON i.symbol = o.symbol AND i.model = o.model AND i.date = o.date
  LEFT JOIN known k ON k.symbol = o.symbol AND k.date = o.date
  JOIN ({CLEAN_BARS_SQL}) c ON c.symbol = o.symbol AND c.date = o.date),
t AS (SELECT *, {_forced('known_prediction', 'known_score')} AS known_signal FROM s),
live AS (SELECT symbol, model, exp(sum(net)) - 1 AS earned
         FROM ({_traded_sql("SELECT symbol, model, date, close, known_signal AS signal FROM t",
                            "symbol, model")}) GROUP BY symbol, model),
backtest AS (SELECT symbol, model, exp(sum(net)) - 1 AS earned
             FROM ({_traded_sql("SELECT symbol, model, date, close, adjusted_signal AS signal FROM t",
                                "symbol, model")}) GROUP BY symbol, model)
SELECT symbol, model, count(*)::BIGINT AS days,
  count_if(known_prediction IS DISTINCT FROM predicted_signal)::BIGINT AS signal_changes,
  count_if({_forced('0', 'known_score')} <> {_forced('0', 'sentiment_score')})::BIGINT AS news_changes,
  count_if(known_signal IS DISTINCT FROM adjusted_signal)::BIGINT AS traded_changes,
  any_value(live.earned) AS live_return_tc, any_value(backtest.earned) AS backtest_return_tc
FROM t JOIN live USING (symbol, model) JOIN backtest USING (symbol, model) GROUP BY symbol, model
"""
