"""SQL statements (DuckDB dialect) of the expected results of the news and sentiment jobs,
over the landed tables registered as views under their names.  Tests compare
the Spark jobs with them."""

# Every page element and feed record as a delivery.
DELIVERIES_SQL = """
WITH page_el AS (
  SELECT page_id, symbol, page_number, fetched_at, since_epoch, until_epoch,
         unnest(data) AS a, generate_subscripts(data, 1) AS pos
  FROM news_pages)
SELECT 'page' AS source, page_id AS record_id, pos::INTEGER AS position,
       upper(trim(symbol)) AS symbol, a.id AS article_id, a.type AS item_type,
       a.attributes.publishOn AS publish_text, a.attributes.title AS title,
       a.attributes.commentCount AS comment_count, fetched_at AS delivered_at,
       page_number, since_epoch, until_epoch
FROM page_el
UNION ALL
SELECT 'feed', feed_offset, 1, upper(trim(symbol)), id, type, attributes.publishOn,
       attributes.title, attributes.commentCount, received_at, NULL, NULL, NULL
FROM news_feed
"""


def written_date_sql(text: str) -> str:
    return (f"CASE WHEN regexp_matches(substr({text}, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
            f" THEN try_cast(substr({text}, 1, 10) AS DATE) END")


FLATTEN_NEWS_PAGES_SQL = f"""
WITH d AS ({DELIVERIES_SQL})
SELECT record_id AS page_id, position, symbol, article_id, item_type,
       publish_text AS published_at_text, title, comment_count, delivered_at AS fetched_at
FROM d WHERE source = 'page'
"""

UNION_NEWS_SOURCES_SQL = f"""
WITH d AS ({DELIVERIES_SQL})
SELECT source, record_id, position, symbol, article_id, comment_count, title, delivered_at,
       page_number
FROM d
"""

ARTICLE_PUBLISH_DATE_SQL = f"""
WITH d AS ({DELIVERIES_SQL})
SELECT source, record_id, position, article_id, {written_date_sql('publish_text')} AS publish_date
FROM d
"""

NEWS_SCOPE_FILTER_SQL = f"""
WITH d AS ({DELIVERIES_SQL}),
t AS (
  SELECT *, CASE WHEN regexp_matches(publish_text,
      '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
    THEN try_cast(publish_text AS TIMESTAMPTZ) END AS published_at
  FROM d WHERE source = 'page')
SELECT record_id AS page_id, position, symbol, article_id, published_at
FROM t
WHERE published_at BETWEEN to_timestamp(since_epoch) AND to_timestamp(until_epoch)
"""

def current_news_sql(deliveries: str) -> str:
    """Latest delivery per (symbol, article) over a deliveries query."""
    return f"""
WITH d AS ({deliveries}),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, article_id
      ORDER BY delivered_at DESC, (source = 'feed') DESC, record_id DESC, position ASC) AS rn,
    count(*) OVER (PARTITION BY symbol, article_id) AS deliveries
  FROM d)
SELECT symbol, article_id, publish_text, {written_date_sql('publish_text')} AS publish_date,
       title, comment_count, delivered_at, deliveries::BIGINT AS deliveries
FROM ranked WHERE rn = 1
"""


CURRENT_NEWS_SQL = current_news_sql(DELIVERIES_SQL)

# Feed records alone as deliveries.
FEED_DELIVERIES_SQL = """
SELECT 'feed' AS source, feed_offset AS record_id, 1 AS position,
       upper(trim(symbol)) AS symbol, id AS article_id, type AS item_type,
       attributes.publishOn AS publish_text, attributes.title AS title,
       attributes.commentCount AS comment_count, received_at AS delivered_at
FROM news_feed
"""

NEWS_DUPLICATE_AUDIT_SQL = f"""
WITH d AS ({DELIVERIES_SQL}),
per AS (
  SELECT symbol, article_id, count(*) AS n, count_if(source = 'page') AS n_page,
         count_if(source = 'feed') AS n_feed
  FROM d GROUP BY symbol, article_id)
SELECT symbol, sum(n)::BIGINT AS deliveries, count(*)::BIGINT AS articles,
       (sum(n) - count(*))::BIGINT AS repeated,
       sum(CASE WHEN n_page > 1 THEN n_page - 1 ELSE 0 END)::BIGINT AS page_repeats,
       count_if(n_feed > 0 AND n_page = 0)::BIGINT AS feed_only,
       count_if(n_page > 0 AND n_feed = 0)::BIGINT AS page_only
FROM per GROUP BY symbol
"""

HEADLINE_PROBABILITIES_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY article_id, model ORDER BY scored_at DESC) AS rn
  FROM article_scores),
l AS (
  SELECT article_id, model, scored_at,
    logit_positive::DOUBLE AS lp, logit_negative::DOUBLE AS ln, logit_neutral::DOUBLE AS lu
  FROM latest WHERE rn = 1),
p AS (
  SELECT article_id, model, scored_at,
    CASE WHEN isfinite(lp) AND isfinite(ln) AND isfinite(lu)
         THEN exp(lp) / (exp(lp) + exp(ln) + exp(lu)) END AS positive,
    CASE WHEN isfinite(lp) AND isfinite(ln) AND isfinite(lu)
         THEN exp(ln) / (exp(lp) + exp(ln) + exp(lu)) END AS negative,
    CASE WHEN isfinite(lp) AND isfinite(ln) AND isfinite(lu)
         THEN exp(lu) / (exp(lp) + exp(ln) + exp(lu)) END AS neutral
  FROM l)
SELECT article_id, model, positive, negative, neutral,
  CASE WHEN positive IS NULL THEN NULL
       WHEN positive >= negative AND positive >= neutral THEN 'positive'
       WHEN negative >= neutral THEN 'negative' ELSE 'neutral' END AS label,
  scored_at
FROM p
"""

def daily_aggregates_sql(current: str) -> str:
    """Per (symbol, publish day) aggregates of current articles scored by headline-v1."""
    return f"""
WITH cur AS ({current}),
probs AS ({HEADLINE_PROBABILITIES_SQL}),
scored AS (
  SELECT c.symbol, c.publish_date AS date, c.comment_count, p.positive, p.negative,
         p.neutral, p.label
  FROM cur c JOIN probs p ON p.article_id = c.article_id
  WHERE p.model = 'headline-v1' AND p.positive IS NOT NULL AND c.publish_date IS NOT NULL)
SELECT symbol, date, count(*)::BIGINT AS article_count,
       sum(positive) AS sum_positive, sum(negative) AS sum_negative, sum(neutral) AS sum_neutral,
       coalesce(sum(comment_count), 0)::BIGINT AS total_comments,
       count_if(label = 'negative') AS nn, count_if(label = 'neutral') AS nu,
       count_if(label = 'positive') AS np
FROM scored GROUP BY symbol, date
"""


DAILY_AGGREGATES_SQL = daily_aggregates_sql(CURRENT_NEWS_SQL)

DAILY_NEWS_TOTALS_SQL = f"""
WITH a AS ({DAILY_AGGREGATES_SQL})
SELECT symbol, date, article_count, sum_positive, sum_negative, sum_neutral, total_comments
FROM a
"""

def daily_full_sql(aggregates: str) -> str:
    return f"""
WITH a AS ({aggregates}),
p AS (
  SELECT *, sum_positive + sum_negative + sum_neutral AS total, greatest(nn, nu, np) AS top
  FROM a),
r AS (
  SELECT *,
    CASE WHEN total <> 0 THEN round_even(sum_positive / total * 1000, 0) / 1000 END
      AS prob_positive,
    CASE WHEN total <> 0 THEN round_even(sum_negative / total * 1000, 0) / 1000 END
      AS prob_negative,
    CASE WHEN total <> 0 THEN round_even(sum_neutral / total * 1000, 0) / 1000 END
      AS prob_neutral,
    CASE WHEN (nn = top)::INT + (nu = top)::INT + (np = top)::INT = 1
         THEN CASE WHEN nn = top THEN 'negative' WHEN nu = top THEN 'neutral' ELSE 'positive' END
         ELSE 'tie:' || concat_ws(',', CASE WHEN nn = top THEN 'negative' END,
                                  CASE WHEN nu = top THEN 'neutral' END,
                                  CASE WHEN np = top THEN 'positive' END) END AS voted_label
  FROM p),
s AS (
  SELECT *,
    CASE WHEN prob_positive IS NULL THEN NULL
         WHEN prob_neutral >= prob_positive AND prob_neutral >= prob_negative THEN 'neutral'
         WHEN prob_positive >= prob_negative THEN 'positive' ELSE 'negative' END
      AS majority_label,
    round_even((prob_positive - prob_negative) * (1 - prob_neutral) * 100 * 10, 0) / 10
      AS sentiment_score
  FROM r)
SELECT *,
  CASE WHEN sentiment_score IS NULL THEN NULL
       WHEN sentiment_score = 0 THEN '100% Neutral'
       WHEN abs(sentiment_score) = 100 THEN
         '100% ' || CASE WHEN sentiment_score > 0 THEN 'Positive' ELSE 'Negative' END
       ELSE printf('%.1f%% %s, %.1f%% Neutral', abs(sentiment_score),
                   CASE WHEN sentiment_score > 0 THEN 'Positive' ELSE 'Negative' END,
                   100 - abs(sentiment_score)) END AS sentiment_interpretation
FROM s
"""


_DAILY_FULL = daily_full_sql(DAILY_AGGREGATES_SQL)

DAILY_PROBABILITIES_SQL = f"""
WITH f AS ({_DAILY_FULL})
SELECT symbol, date, prob_positive, prob_negative, prob_neutral FROM f
"""

SENTIMENT_SCALE_SQL = f"""
WITH f AS ({_DAILY_FULL})
SELECT symbol, date, majority_label, sentiment_score, sentiment_interpretation FROM f
"""

DAILY_LABEL_VOTES_SQL = f"""
WITH f AS ({_DAILY_FULL})
SELECT symbol, date, voted_label,
  map_from_entries(list_filter(
    [{{'k': 'negative', 'v': nn::BIGINT}}, {{'k': 'neutral', 'v': nu::BIGINT}},
     {{'k': 'positive', 'v': np::BIGINT}}], lambda x: x.v > 0)) AS label_distribution
FROM f
"""

def daily_sentiment_sql(full: str) -> str:
    return f"""
WITH f AS ({full})
SELECT symbol, date, prob_neutral, prob_positive, prob_negative, total_comments, voted_label,
  article_count,
  map_from_entries(list_filter(
    [{{'k': 'negative', 'v': nn::BIGINT}}, {{'k': 'neutral', 'v': nu::BIGINT}},
     {{'k': 'positive', 'v': np::BIGINT}}], lambda x: x.v > 0)) AS label_distribution,
  majority_label, sentiment_score, sentiment_interpretation
FROM f
"""


DAILY_SENTIMENT_SQL = daily_sentiment_sql(_DAILY_FULL)

# Daily sentiment of the current feed articles alone.
FEED_DAILY_SENTIMENT_SQL = daily_sentiment_sql(daily_full_sql(daily_aggregates_sql(
    current_news_sql(FEED_DELIVERIES_SQL))))

STREAM_NEWS_FEED_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY upper(trim(symbol)), id
                               ORDER BY received_at DESC, feed_offset DESC) AS rn
  FROM news_feed)
SELECT upper(trim(symbol)) AS symbol, id AS article_id, attributes.title AS title,
       attributes.commentCount AS comment_count,
       {written_date_sql('attributes.publishOn')} AS publish_date, received_at,
       feed_offset AS last_offset
FROM r WHERE rn = 1
"""
