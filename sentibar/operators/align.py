"""Aligning price features with daily sentiment: bounds, clipping, the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentibar.functions.sentiment import day_type
from sentibar.operators.features import FEATURE_COLUMNS
from sentibar.operators.sentiment import DAILY_SENTIMENT_COLUMNS


def aligned_rows(features: DataFrame, daily: DataFrame, slices: int | None = None) -> DataFrame:
    """Feature rows and daily rows of each symbol side by side: every row
    carries its symbol's price and news date ranges, and price rows carry
    their day's news columns.

    Both inputs are appended and clustered by symbol once; the ranges are
    window aggregates per symbol and the day's news is a window per (symbol,
    date) inside the same partitions, so neither input is computed twice and
    there is one shuffle instead of a join plus a re-shuffle.  Both sides
    hold at most one row per trading or publish day per symbol, so a
    symbol's partition is bounded by the calendar however much news the
    symbol carries.  ``slices`` is the number of partitions that symbols are dealt to;
    without it Spark chooses one by the bytes shuffled.
    """
    news_columns = [c for c in daily.columns if c not in ("symbol", "date")]
    rows = (features.withColumn("_price", F.lit(True))
            .unionByName(daily.withColumn("_news", F.lit(True)), allowMissingColumns=True))
    if slices:
        rows = rows.repartition(slices, "symbol")
    w = Window.partitionBy("symbol")
    on_price = F.when(F.col("_price"), F.col("date"))
    on_news = F.when(F.col("_news"), F.col("date"))
    rows = rows.withColumns({
        "price_first": F.min(on_price).over(w), "price_last": F.max(on_price).over(w),
        "news_first": F.min(on_news).over(w), "news_last": F.max(on_news).over(w)})
    day = Window.partitionBy("symbol", "date")
    return rows.withColumns({
        **{c: F.first(c, ignorenulls=True).over(day) for c in news_columns},
        "_day_has_news": F.max(F.coalesce(F.col("_news"), F.lit(False))).over(day)})


def _window_bounds(df: DataFrame) -> DataFrame:
    lower = F.greatest("price_first", "news_first")
    upper = F.least("price_last", "news_last")
    usable = (F.col("price_first").isNotNull() & F.col("news_first").isNotNull()
              & (lower <= upper))
    return df.withColumns({"clip_lower": F.when(usable, lower),
                           "clip_upper": F.when(usable, upper)})


def date_bounds(features: DataFrame, daily: DataFrame) -> DataFrame:
    """Per symbol: first and last feature date, first and last daily-sentiment
    date, and the shared window (NULL when a side is missing or disjoint)."""
    price = features.groupBy("symbol").agg(F.min("date").alias("price_first"),
                                           F.max("date").alias("price_last"))
    news = daily.groupBy("symbol").agg(F.min("date").alias("news_first"),
                                       F.max("date").alias("news_last"))
    both = price.join(news, "symbol", "full_outer")
    return _window_bounds(both).select("symbol", "price_first", "price_last", "news_first",
                                       "news_last", "clip_lower", "clip_upper")


def inside_window(df: DataFrame) -> DataFrame:
    return _window_bounds(df).where(
        F.col("clip_lower").isNotNull()
        & F.col("date").between(F.col("clip_lower"), F.col("clip_upper")))


def clip_to_overlap(features: DataFrame, daily: DataFrame) -> DataFrame:
    """Kept (side, symbol, date) rows of both sides after clipping each
    symbol to the dates both sides cover; symbols without a shared window
    keep nothing."""
    kept = inside_window(aligned_rows(features.select("symbol", "date"),
                                      daily.select("symbol", "date")))
    sides = F.filter(F.array(F.when(F.col("_price"), F.lit("price")),
                             F.when(F.col("_news"), F.lit("news"))), lambda x: x.isNotNull())
    return kept.select(F.explode(sides).alias("side"), "symbol", "date")


PANEL_COLUMNS = [*FEATURE_COLUMNS, "existing_news", *DAILY_SENTIMENT_COLUMNS[2:], "day_type"]


def sentiment_panel(features: DataFrame, daily: DataFrame, slices: int | None = None) -> DataFrame:
    """Feature rows inside their symbol's shared window, with that day's
    sentiment.

    News on dates without a feature row is dropped (never moved to another
    day); days without news keep NULL sentiment columns except a score of 0.
    ``slices`` is that of ``aligned_rows``.
    """
    kept = inside_window(aligned_rows(features, daily.select(*DAILY_SENTIMENT_COLUMNS), slices))
    has_news = F.col("_day_has_news")
    return (kept.where(F.col("_price"))
            .withColumns({"existing_news": has_news,
                          "sentiment_score": F.coalesce(F.col("sentiment_score"), F.lit(0.0)),
                          "day_type": day_type(has_news)})
            .select(*PANEL_COLUMNS))
