"""SQL statements (DuckDB dialect) of the expected results of the panel jobs,
over the landed tables registered as views under their names.  Tests compare
the Spark jobs with them."""

from sentibar.plans.news_sql import DAILY_SENTIMENT_SQL
from sentibar.plans.prices_sql import PRICE_FEATURES_SQL

# Per symbol: feature and daily-sentiment date ranges and their overlap.
_BOUNDS = f"""
f AS ({PRICE_FEATURES_SQL}),
d AS ({DAILY_SENTIMENT_SQL}),
pb AS (SELECT symbol, min(date) AS price_first, max(date) AS price_last FROM f GROUP BY symbol),
nb AS (SELECT symbol, min(date) AS news_first, max(date) AS news_last FROM d GROUP BY symbol),
b AS (
  SELECT coalesce(pb.symbol, nb.symbol) AS symbol, price_first, price_last, news_first,
    news_last,
    CASE WHEN price_first IS NOT NULL AND news_first IS NOT NULL
          AND greatest(price_first, news_first) <= least(price_last, news_last)
         THEN greatest(price_first, news_first) END AS clip_lower,
    CASE WHEN price_first IS NOT NULL AND news_first IS NOT NULL
          AND greatest(price_first, news_first) <= least(price_last, news_last)
         THEN least(price_last, news_last) END AS clip_upper
  FROM pb FULL OUTER JOIN nb ON pb.symbol = nb.symbol)
"""

DATE_BOUNDS_SQL = f"WITH {_BOUNDS}\nSELECT * FROM b"

CLIP_TO_OVERLAP_SQL = f"""
WITH {_BOUNDS}
SELECT 'price' AS side, f.symbol, f.date FROM f JOIN b ON b.symbol = f.symbol
WHERE f.date BETWEEN b.clip_lower AND b.clip_upper
UNION ALL
SELECT 'news', d.symbol, d.date FROM d JOIN b ON b.symbol = d.symbol
WHERE d.date BETWEEN b.clip_lower AND b.clip_upper
"""

PANEL_SQL = f"""
WITH {_BOUNDS}
SELECT f.symbol, f.date, f.adj_close, f.close, f.high, f.low, f.open, f.volume, f.label,
  f.sma_20, f.sma_50, f.ema_20, f.volatility_20, f.rsi, f.momentum_10,
  d.symbol IS NOT NULL AS existing_news,
  d.prob_neutral, d.prob_positive, d.prob_negative, d.total_comments, d.voted_label,
  d.article_count, d.label_distribution, d.majority_label,
  coalesce(d.sentiment_score, 0.0) AS sentiment_score, d.sentiment_interpretation,
  CASE WHEN d.symbol IS NOT NULL THEN 'News Day' ELSE 'No News Day' END AS day_type
FROM f JOIN b ON b.symbol = f.symbol AND f.date BETWEEN b.clip_lower AND b.clip_upper
LEFT JOIN d ON d.symbol = f.symbol AND d.date = f.date
"""

PANEL_QUALITY_REPORT_SQL = f"""
WITH p AS ({PANEL_SQL}),
c AS (
  SELECT
    0::BIGINT AS columns_exist,
    count_if(sentiment_score IS NULL OR sentiment_score NOT BETWEEN -100 AND 100)::BIGINT
      AS score_range,
    count_if(existing_news IS NULL)::BIGINT AS existing_news_boolean,
    count_if(day_type IS NULL OR day_type NOT IN ('News Day', 'No News Day'))::BIGINT
      AS day_type_values,
    count_if(date IS NULL)::BIGINT AS date_not_null,
    count_if(coalesce(article_count < 0, false))::BIGINT AS article_count_non_negative,
    count_if((prob_neutral IS NOT NULL OR prob_positive IS NOT NULL OR prob_negative IS NOT NULL)
             AND abs(coalesce(prob_neutral, 0) + coalesce(prob_positive, 0)
                     + coalesce(prob_negative, 0) - 1) >= 0.01)::BIGINT
      AS probabilities_sum_to_one,
    0::BIGINT AS distribution_format,
    count_if(NOT existing_news AND sentiment_score IS DISTINCT FROM 0)::BIGINT
      AS no_news_score_zero
  FROM p)
SELECT check_name, violations, violations = 0 AS passed
FROM c UNPIVOT (violations FOR check_name IN (columns_exist, score_range,
  existing_news_boolean, day_type_values, date_not_null, article_count_non_negative,
  probabilities_sum_to_one, distribution_format, no_news_score_zero))
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT symbol, date,
  CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY date)
            > count(*) OVER (PARTITION BY symbol)
              - ceil(0.3 * count(*) OVER (PARTITION BY symbol))
       THEN 'test' ELSE 'train' END AS split
FROM p
"""

PANEL_UPSERT_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT symbol, date, existing_news, article_count, sentiment_score, label, close, sma_50
FROM p
"""

PANEL_EXCHANGE_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT symbol, date, close, label, existing_news, prob_positive, article_count,
       label_distribution, voted_label, sentiment_score, sentiment_interpretation, day_type
FROM p
"""

# The sixteen model inputs in model order, NULL as 0 and the news flag as 0/1.
_INPUTS = ["adj_close", "close", "high", "low", "open", "volume", "sma_20", "sma_50", "ema_20",
           "volatility_20", "rsi", "momentum_10", "existing_news", "total_comments",
           "article_count", "sentiment_score"]
_INPUT_VALUES = ", ".join(f"coalesce({c}::DOUBLE, 0.0)" for c in _INPUTS)

FEATURE_MATRIX_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT symbol, date, label, list_value({_INPUT_VALUES}) AS features FROM p
"""

_SCALED = ", ".join(f"(x{k} - m{k}) / CASE WHEN s{k} = 0 THEN 1.0 ELSE s{k} END"
                    for k in range(len(_INPUTS)))
_STATS = ", ".join(f"avg(x{k}) AS m{k}, stddev_pop(x{k}) AS s{k}" for k in range(len(_INPUTS)))
_COLUMNS = ", ".join(f"coalesce({c}::DOUBLE, 0.0) AS x{k}" for k, c in enumerate(_INPUTS))

STANDARD_SCALE_SQL = f"""
WITH p AS ({PANEL_SQL}),
x AS (
  SELECT symbol, date, label, {_COLUMNS},
    CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY date)
              > count(*) OVER (PARTITION BY symbol)
                - ceil(0.3 * count(*) OVER (PARTITION BY symbol))
         THEN 'test' ELSE 'train' END AS split
  FROM p),
st AS (SELECT symbol, {_STATS} FROM x WHERE split = 'train' GROUP BY symbol)
SELECT x.symbol, x.date, x.split, x.label, list_value({_SCALED}) AS scaled
FROM x JOIN st ON st.symbol = x.symbol
"""
