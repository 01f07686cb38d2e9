"""Shared building blocks of the named jobs: the landed tables turned into
the library's core tables (clean bars, features, current news, daily
sentiment, current signals).  Every builder takes the folder holding the
landed tables and is lazy, but for counts of rows by which it chooses how
many partitions to use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar.operators import bars as bar_ops
from sentibar.operators import news as news_ops
from sentibar.operators import sentiment as sent_ops
from sentibar.operators import signals as sig_ops
from sentibar.operators.features import price_features, price_series
from sentibar.operators.series import slices
from sentibar.sources import landed

SCORER = "headline-v1"
#: News deliveries that one task groups and joins with their scores at about the most.
DELIVERIES_EACH = 250_000


def clean_bars(spark: SparkSession, root: str,
               columns: tuple[str, ...] | None = None) -> DataFrame:
    return bar_ops.clean_bars(landed.read_bars(spark, root), columns)


def series(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars with every per-symbol series column (no row dropped)."""
    return price_series(clean_bars(spark, root))


def features(spark: SparkSession, root: str) -> DataFrame:
    return price_features(clean_bars(spark, root))


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    return news_ops.news_deliveries(landed.read_news_pages(spark, root),
                                    landed.read_news_feed(spark, root))


def current_news(spark: SparkSession, root: str) -> DataFrame:
    return news_ops.current_articles(deliveries(spark, root))


def probabilities(spark: SparkSession, root: str) -> DataFrame:
    return sent_ops.headline_probabilities(landed.read_article_scores(spark, root))


def scored_articles(deliveries: DataFrame, scores: DataFrame) -> DataFrame:
    """Current articles of ``deliveries``, without titles, with their probabilities.

    Both tables are dealt by article once, to partitions that don't grow with them, and
    are grouped and joined there.  Hardly any article is delivered often, so grouping
    before the shuffle would only sort every file once more.
    """
    n = slices(deliveries, DELIVERIES_EACH)
    known = deliveries.where(F.col("article_id").isNotNull()).repartition(n, "article_id")
    return sent_ops.scored_news(
        news_ops.current_articles(known, title=False),
        sent_ops.scorer_probabilities(scores.repartition(n, "article_id"), SCORER), SCORER)


def scored_news(spark: SparkSession, root: str) -> DataFrame:
    return scored_articles(deliveries(spark, root), landed.read_article_scores(spark, root))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return sent_ops.daily_sentiment(scored_news(spark, root))


def current_signals(spark: SparkSession, root: str) -> DataFrame:
    return sig_ops.current_model_signals(landed.read_model_signals(spark, root))


def signal_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current signals with their day's close (series not yet length-checked)."""
    return sig_ops.signal_bars(current_signals(spark, root),
                               clean_bars(spark, root, columns=("close",)))


def signal_series(spark: SparkSession, root: str) -> DataFrame:
    """Backtestable signal series (at least two rows per symbol and model)."""
    return sig_ops.signal_series(current_signals(spark, root),
                                 clean_bars(spark, root, columns=("close",)))
