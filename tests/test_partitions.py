"""Tasks hold about as many rows of a long table as of a short one."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentibar.operators import align, features
from sentibar.operators.sentiment import DAILY_SENTIMENT_COLUMNS
from sentibar.plans import inputs


def bars(spark):
    days = spark.range(60).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("date"))
    symbols = spark.range(40).select(F.concat(F.lit("S"), "id").alias("symbol"))
    price = F.lit(1.0) + F.dayofmonth("date")
    return symbols.crossJoin(days).select("symbol", "date", *[price.alias(c) for c in (
        "adj_close", "close", "high", "low", "open")], F.lit(5).cast("bigint").alias("volume"))


def test_more_bars_are_dealt_to_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(features, "BARS_EACH", 100)
    assert features.price_series(bars(spark)).rdd.getNumPartitions() == 2400 // 100


def test_the_panel_keeps_the_partitions_it_is_given(spark):
    rows = features.price_features(bars(spark))
    score = F.lit(0.5)
    daily = bars(spark).select("symbol", "date", *[
        (F.create_map(F.lit("neutral"), F.lit(1).cast("bigint")) if c == "label_distribution" else score).alias(c)
        for c in DAILY_SENTIMENT_COLUMNS[2:]])
    assert align.sentiment_panel(rows, daily, 24).rdd.getNumPartitions() == 24


def test_more_news_is_dealt_to_more_partitions(spark, monkeypatch):
    # Made-up deliveries: 300 articles that came twice each, and 40 records without an article's id.
    deliveries = spark.range(640).select(
        F.lit("feed").alias("source"), F.col("id").alias("record_id"), F.lit(1).alias("position"),
        F.lit("A").alias("symbol"),
        F.when(F.col("id") < 600, (F.col("id") % 300).cast("string")).alias("article_id"),
        F.lit("2024-01-02T10:00:00-05:00").alias("publish_text"), F.col("id").alias("comment_count"),
        F.timestamp_seconds("id").alias("delivered_at"))
    scores = spark.range(300).select(
        F.col("id").cast("string").alias("article_id"), F.lit(inputs.SCORER).alias("model"),
        *[F.lit(1.0).cast("float").alias(f"logit_{c}") for c in ("positive", "negative", "neutral")],
        F.timestamp_seconds("id").alias("scored_at"))
    monkeypatch.setattr(inputs, "DELIVERIES_EACH", 10)
    found = inputs.scored_articles(deliveries, scores)
    assert {(int(r.article_id), r.comment_count) for r in found.collect()} == {(i, i + 300) for i in range(300)}
    assert found.count() == 300
    assert found.rdd.getNumPartitions() == 64
