"""SQL statements (DuckDB dialect) of the expected results of the price jobs,
over the landed tables registered as views under their names.  Tests compare
the Spark jobs with them."""

# Clean bars: latest delivery per (symbol, date), NaN prices as NULL.
CLEAN_BARS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC) AS rn
  FROM bars)
SELECT symbol, date,
  CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  volume
FROM ranked WHERE rn = 1
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_BARS_SQL})\n{body}"


BAR_QUARANTINE_SQL = _with_clean("""
SELECT symbol, date, 'close_missing' AS reason, close FROM clean WHERE close IS NULL
UNION ALL SELECT symbol, date, 'close_not_positive', close FROM clean WHERE close <= 0
UNION ALL SELECT symbol, date, 'high_below_low', close FROM clean
  WHERE high IS NOT NULL AND low IS NOT NULL AND high < low
UNION ALL SELECT symbol, date, 'volume_missing', close FROM clean WHERE volume IS NULL
""")

LATEST_BAR_SQL = _with_clean("""
SELECT symbol, date, close, volume, bars_count FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn,
         count(*) OVER (PARTITION BY symbol)::BIGINT AS bars_count
  FROM clean)
WHERE rn = 1
""")

BAR_DIRECTION_SQL = _with_clean("""
SELECT symbol, date, CASE WHEN close < open THEN 'down' ELSE 'up' END AS direction, volume
FROM clean
""")

FORWARD_FILL_SQL = _with_clean("""
SELECT symbol, date, close,
  last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled
FROM clean
""")

_RETURNS = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
filled AS (
  SELECT symbol, date, close,
    last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled
  FROM clean),
rets AS (
  SELECT symbol, date, close, close_filled,
    CASE WHEN lag(close_filled) OVER (PARTITION BY symbol ORDER BY date) = 0 THEN NULL
         ELSE close_filled / lag(close_filled) OVER (PARTITION BY symbol ORDER BY date) - 1
    END AS ret
  FROM filled)
"""

PCT_CHANGE_SQL = _RETURNS + "SELECT symbol, date, ret FROM rets"

MOVING_AVERAGES_SQL = _with_clean("""
SELECT symbol, date,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
  CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
FROM clean
WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
""")

ROLLING_VOLATILITY_SQL = _with_clean("""
SELECT symbol, date,
  CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS volatility_20
FROM clean
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
""")

RETURN_STRENGTH_INDEX_SQL = _RETURNS + """
, ms AS (
  SELECT symbol, date,
    CASE WHEN count(ret) OVER w = 14 THEN avg(ret) OVER w END AS m,
    CASE WHEN count(ret) OVER w = 14 THEN stddev_samp(ret) OVER w END AS s
  FROM rets
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, date,
  CASE WHEN m IS NULL OR s IS NULL THEN NULL
       WHEN s = 0 THEN CASE WHEN m <> 0 THEN 100.0 END
       WHEN m / s = -1 THEN NULL
       ELSE 100 - 100 / (1 + m / s) END AS rsi
FROM ms
"""

MOMENTUM_SQL = _with_clean("""
SELECT symbol, date,
  close - lag(close, 10) OVER (PARTITION BY symbol ORDER BY date) AS momentum_10
FROM clean
""")


# Every clean bar with its series columns.  The exponentially weighted sums
# use blocks of 369 rows (0.9047...**369 < 1e-16 for span 20) with the
# sums of all earlier blocks carried in, exactly as the Spark operator defines them.
SERIES_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
f AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled
  FROM clean),
r AS (
  SELECT *,
    CASE WHEN lag(close_filled) OVER w = 0 THEN NULL
         ELSE close_filled / lag(close_filled) OVER w - 1 END AS ret,
    (row_number() OVER w - 1) AS pos,
    close_filled IS NOT NULL AND lag(close_filled) OVER w IS NULL AS first_fill
  FROM f WINDOW w AS (PARTITION BY symbol ORDER BY date)),
k AS (
  SELECT *, pos // 369 AS blk, pos % 369 AS p,
    CASE WHEN ret IS NULL THEN 0.0 ELSE 1.0 END AS x_w,
    coalesce(ret, 0.0) AS x_a, coalesce(ret * ret, 0.0) AS x_b,
    CASE WHEN first_fill THEN close_filled / (2.0 / 21) ELSE coalesce(close_filled, 0.0) END
      AS x_e,
    19.0 / 21 AS b
  FROM r),
loc AS (
  SELECT *,
    pow(b, p) * sum(x_w * pow(b, -p)) OVER blkw AS lw,
    pow(b * b, p) * sum(x_w * pow(b * b, -p)) OVER blkw AS lq,
    pow(b, p) * sum(x_a * pow(b, -p)) OVER blkw AS la,
    pow(b, p) * sum(x_b * pow(b, -p)) OVER blkw AS lb,
    pow(b, p) * sum(x_e * pow(b, -p)) OVER blkw AS le
  FROM k
  WINDOW blkw AS (PARTITION BY symbol, blk ORDER BY pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (
  SELECT *,
    lw + coalesce(list_reduce(list(lw) FILTER (p = 368) OVER prev,
                             lambda total, x: total * pow(b, 369) + x), 0)
      * pow(b, p + 1) AS sw,
    lq + coalesce(list_reduce(list(lq) FILTER (p = 368) OVER prev,
                             lambda total, x: total * pow(b * b, 369) + x), 0)
      * pow(b * b, p + 1) AS sq,
    la + coalesce(list_reduce(list(la) FILTER (p = 368) OVER prev,
                             lambda total, x: total * pow(b, 369) + x), 0)
      * pow(b, p + 1) AS sa,
    lb + coalesce(list_reduce(list(lb) FILTER (p = 368) OVER prev,
                             lambda total, x: total * pow(b, 369) + x), 0)
      * pow(b, p + 1) AS sb,
    le + coalesce(list_reduce(list(le) FILTER (p = 368) OVER prev,
                             lambda total, x: total * pow(b, 369) + x), 0)
      * pow(b, p + 1) AS se,
    count(ret) OVER (PARTITION BY symbol ORDER BY pos
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_ret
  FROM loc
  WINDOW prev AS (PARTITION BY symbol ORDER BY pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
v AS (
  SELECT *,
    CASE WHEN n_ret >= 2 AND sw * sw - sq <> 0
         THEN sqrt(greatest((sw * sb - sa * sa) / (sw * sw - sq), 0.0)) END AS vol,
    CASE WHEN close_filled IS NOT NULL THEN (2.0 / 21) * se END AS ema_20
  FROM s),
leads AS (
  SELECT *,
    lead(ret, 1) OVER w AS r1, lead(ret, 2) OVER w AS r2, lead(ret, 3) OVER w AS r3,
    lead(ret, 4) OVER w AS r4, lead(ret, 5) OVER w AS r5, lead(ret, 6) OVER w AS r6,
    lead(ret, 7) OVER w AS r7, lead(ret, 8) OVER w AS r8, lead(ret, 9) OVER w AS r9,
    lead(1, 11) OVER w AS more,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END
      AS volatility_20,
    CASE WHEN count(ret) OVER w14 = 14 THEN avg(ret) OVER w14 END AS m14,
    CASE WHEN count(ret) OVER w14 = 14 THEN stddev_samp(ret) OVER w14 END AS s14,
    close - lag(close, 10) OVER w AS momentum_10
  FROM v
  WINDOW w AS (PARTITION BY symbol ORDER BY date),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
sums AS (
  SELECT *, ret AS s0, ret + r1 AS s1, ret + r1 + r2 AS s2, ret + r1 + r2 + r3 AS s3,
    ret + r1 + r2 + r3 + r4 AS s4, ret + r1 + r2 + r3 + r4 + r5 AS s5,
    ret + r1 + r2 + r3 + r4 + r5 + r6 AS s6, ret + r1 + r2 + r3 + r4 + r5 + r6 + r7 AS s7,
    ret + r1 + r2 + r3 + r4 + r5 + r6 + r7 + r8 AS s8,
    ret + r1 + r2 + r3 + r4 + r5 + r6 + r7 + r8 + r9 AS s9,
    2.5 * vol AS u, -2.5 * vol AS l
  FROM leads)
SELECT symbol, date, adj_close, close, high, low, open, volume, close_filled, ret, vol,
  CASE WHEN more IS NULL OR s9 IS NULL OR vol IS NULL THEN NULL
       WHEN greatest(s0, s1, s2, s3, s4, s5, s6, s7, s8, s9) >= u THEN 1
       WHEN least(s0, s1, s2, s3, s4, s5, s6, s7, s8, s9) <= l THEN -1
       ELSE 0 END::INTEGER AS label,
  sma_20, sma_50, ema_20, volatility_20,
  CASE WHEN m14 IS NULL OR s14 IS NULL THEN NULL
       WHEN s14 = 0 THEN CASE WHEN m14 <> 0 THEN 100.0 END
       WHEN m14 / s14 = -1 THEN NULL
       ELSE 100 - 100 / (1 + m14 / s14) END AS rsi,
  momentum_10
FROM sums
"""

EWM_VOLATILITY_SQL = f"WITH s AS ({SERIES_SQL})\nSELECT symbol, date, vol FROM s"
EMA_SQL = f"WITH s AS ({SERIES_SQL})\nSELECT symbol, date, ema_20 FROM s"
TRIPLE_BARRIER_LABELS_SQL = f"WITH s AS ({SERIES_SQL})\nSELECT symbol, date, label FROM s"

FEATURE_COLUMNS_SQL = ("symbol, date, adj_close, close, high, low, open, volume, label, "
                       "sma_20, sma_50, ema_20, volatility_20, rsi, momentum_10")

PRICE_FEATURES_SQL = f"""
WITH s AS ({SERIES_SQL})
SELECT {FEATURE_COLUMNS_SQL} FROM s
WHERE adj_close IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND open IS NOT NULL AND volume IS NOT NULL AND label IS NOT NULL AND sma_20 IS NOT NULL
  AND sma_50 IS NOT NULL AND ema_20 IS NOT NULL AND volatility_20 IS NOT NULL
  AND rsi IS NOT NULL AND momentum_10 IS NOT NULL
"""

LABEL_BALANCE_SQL = f"""
WITH f AS ({PRICE_FEATURES_SQL})
SELECT symbol, count(*)::BIGINT AS rows, count_if(label = -1)::BIGINT AS down,
       count_if(label = 0)::BIGINT AS flat, count_if(label = 1)::BIGINT AS up,
       count_if(label = 1) / count(*) AS up_share
FROM f GROUP BY symbol
"""

FIXED_BARRIER_LABELS_SQL = f"""
WITH s AS ({SERIES_SQL}),
l AS (
  SELECT symbol, date, ret AS s0, ret + lead(ret, 1) OVER w AS s1,
         ret + lead(ret, 1) OVER w + lead(ret, 2) OVER w AS s2, lead(1, 4) OVER w AS more
  FROM s WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date,
  CASE WHEN more IS NULL OR s2 IS NULL THEN NULL
       WHEN greatest(s0, s1, s2) >= 0.15 THEN 1
       WHEN least(s0, s1, s2) <= -0.05 THEN -1 ELSE 0 END::INTEGER AS label
FROM l
"""

MISSING_BARS_SQL = f"""
WITH c AS (SELECT symbol, date FROM ({CLEAN_BARS_SQL})),
span AS (SELECT symbol, min(date) AS first, max(date) AS last FROM c GROUP BY symbol),
listed AS (
  SELECT s.symbol, d.date, c.date IS NOT NULL AS there
  FROM (SELECT DISTINCT date FROM c) d JOIN span s ON d.date BETWEEN s.first AND s.last
  LEFT JOIN c ON c.symbol = s.symbol AND c.date = d.date),
market AS (
  SELECT date, row_number() OVER (ORDER BY date) AS number
  FROM listed GROUP BY date HAVING 2 * count_if(there) >= count(*)),
missing AS (
  SELECT symbol, date, number - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run
  FROM listed JOIN market USING (date) WHERE NOT there)
SELECT symbol, min(date) AS first_missing, max(date) AS last_missing, count(*)::BIGINT AS days
FROM missing GROUP BY symbol, run
"""
