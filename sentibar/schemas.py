"""Declared schemas of landed inputs and of the tables the library writes.

Landed tables are always read with these schemas: no inference, and nested
fields the jobs never use (authors, image links, lock flags) are left out of
the read schema so Parquet prunes them.
"""

from __future__ import annotations

from pyspark.sql import types as T

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PRICE_COLUMNS = ["adj_close", "close", "high", "low", "open"]
CLEAN_BAR_COLUMNS = ["symbol", "date", *PRICE_COLUMNS, "volume"]

ARTICLE_ATTRIBUTES = T.StructType([
    T.StructField("publishOn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("commentCount", T.LongType()),
])

ARTICLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("attributes", ARTICLE_ATTRIBUTES),
])

NEWS_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("since_epoch", T.LongType()),
    T.StructField("until_epoch", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("data", T.ArrayType(ARTICLE)),
])

NEWS_FEED = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("attributes", ARTICLE_ATTRIBUTES),
])

ARTICLE_SCORES = T.StructType([
    T.StructField("article_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("logit_positive", T.FloatType()),
    T.StructField("logit_negative", T.FloatType()),
    T.StructField("logit_neutral", T.FloatType()),
    T.StructField("scored_at", T.TimestampType()),
])

MODEL_SIGNALS = T.StructType([
    T.StructField("signal_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("model", T.StringType()),
    T.StructField("predicted_signal", T.IntegerType()),
    T.StructField("issued_at", T.TimestampType()),
])

OVERRIDE_GRID = T.StructType([
    T.StructField("strategy", T.StringType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
])

LANDED = {
    "bars": BARS,
    "news_pages": NEWS_PAGES,
    "news_feed": NEWS_FEED,
    "article_scores": ARTICLE_SCORES,
    "model_signals": MODEL_SIGNALS,
    "override_grid": OVERRIDE_GRID,
}

LABEL_MAP = T.MapType(T.StringType(), T.LongType())

# The current news table (one row per symbol and article).
CURRENT_NEWS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("publish_text", T.StringType()),
    T.StructField("publish_date", T.DateType()),
    T.StructField("title", T.StringType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("deliveries", T.LongType()),
])

# The price/sentiment panel, in column order.
PANEL = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("sma_20", T.DoubleType()),
    T.StructField("sma_50", T.DoubleType()),
    T.StructField("ema_20", T.DoubleType()),
    T.StructField("volatility_20", T.DoubleType()),
    T.StructField("rsi", T.DoubleType()),
    T.StructField("momentum_10", T.DoubleType()),
    T.StructField("existing_news", T.BooleanType()),
    T.StructField("prob_neutral", T.DoubleType()),
    T.StructField("prob_positive", T.DoubleType()),
    T.StructField("prob_negative", T.DoubleType()),
    T.StructField("total_comments", T.LongType()),
    T.StructField("voted_label", T.StringType()),
    T.StructField("article_count", T.LongType()),
    T.StructField("label_distribution", LABEL_MAP),
    T.StructField("majority_label", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sentiment_interpretation", T.StringType()),
    T.StructField("day_type", T.StringType()),
])

# The sixteen model inputs, in the order the model sees them.
MODEL_FEATURES = [
    "adj_close", "close", "high", "low", "open", "volume",
    "sma_20", "sma_50", "ema_20", "volatility_20", "rsi", "momentum_10",
    "existing_news", "total_comments", "article_count", "sentiment_score",
]
