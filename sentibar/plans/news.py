"""Jobs over landed news and headline scores: flattening, unifying, the
current article table, headline probabilities and daily sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar.operators import news as news_ops
from sentibar.operators import scoring
from sentibar.operators import sentiment as sent_ops
from sentibar.plans import inputs
from sentibar.plans.news_store import upsert_news
from sentibar.plans.storage import write_table
from sentibar.session import run_folder
from sentibar.sources import landed


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return landed.read_news_pages(spark, root)


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return landed.read_news_feed(spark, root)


def flatten_pages(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the flat page-article table below ``out_dir`` and return it."""
    flat = news_ops.flatten_news_pages(_pages(spark, root))
    return write_table(flat, f"{out_dir}/page_articles")


def flatten_news_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per page element with snake_case columns; duplicates kept."""
    return flatten_pages(spark, root, run_folder(spark, "flatten_news_pages", root))


def news_scope_filter(spark: SparkSession, root: str) -> DataFrame:
    return news_ops.news_scope_filter(_pages(spark, root))


def article_publish_date(spark: SparkSession, root: str) -> DataFrame:
    return news_ops.article_publish_dates(_pages(spark, root), _feed(spark, root))


def union_news_sources(spark: SparkSession, root: str) -> DataFrame:
    return news_ops.union_news_sources(_pages(spark, root), _feed(spark, root))


def maintain_current_news(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Upsert the backfill pages, then the live feed, into the current news
    table kept at ``store``; returns the table after both batches."""
    upsert_news(spark, store, news_ops.page_deliveries(_pages(spark, root)), 1)
    return upsert_news(spark, store, news_ops.feed_deliveries(_feed(spark, root)), 2)


def merge_news_updates(spark: SparkSession, root: str) -> DataFrame:
    """The current news table: one row per (symbol, article), latest delivery."""
    store = run_folder(spark, "merge_news_updates", root) + "/current_news"
    return maintain_current_news(spark, root, store)


def news_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return news_ops.news_duplicate_audit(inputs.deliveries(spark, root))


def headline_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return inputs.probabilities(spark, root)


def daily_news_totals(spark: SparkSession, root: str) -> DataFrame:
    return sent_ops.daily_news_totals(inputs.scored_news(spark, root))


def daily_label_votes(spark: SparkSession, root: str) -> DataFrame:
    return sent_ops.daily_label_votes(inputs.scored_news(spark, root))


def daily_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return sent_ops.daily_probabilities(inputs.scored_news(spark, root))


def sentiment_scale(spark: SparkSession, root: str) -> DataFrame:
    return sent_ops.sentiment_scale(inputs.scored_news(spark, root))


def build_daily_sentiment(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the daily sentiment table keyed by (symbol, date) and return it."""
    return write_table(inputs.daily_sentiment(spark, root), f"{out_dir}/daily_sentiment",
                       keys=("symbol", "date"))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """One sentiment row per (symbol, publish day) with scored news."""
    return build_daily_sentiment(spark, root, run_folder(spark, "daily_sentiment", root))


def sentiment_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sent_ops.sentiment_score_quantiles(inputs.daily_sentiment(spark, root))


def learnt_scorer(spark: SparkSession, root: str, articles: DataFrame,
                  out_dir: str) -> scoring.WordScorer | None:
    """Words learnt from the ``articles`` that the landed scorer has labelled, written
    below ``out_dir``; None when there are none."""
    labels = (inputs.probabilities(spark, root).where(F.col("model") == inputs.SCORER)
              .select("article_id", "label"))
    # Written first, as fitting reads them several times.
    labelled = write_table(articles.join(labels, "article_id").select("title", "label"),
                           f"{out_dir}/labelled")
    scorer = scoring.fit_scorer(labelled)
    if scorer is None:
        return None
    return scorer._replace(words=write_table(scorer.words, f"{out_dir}/words"))


def score_headlines(spark: SparkSession, root: str,
                    load_model: scoring.ModelLoader | None = None) -> DataFrame:
    """Score the title of every current article, those never scored before included.

    ``load_model`` gives a model of the caller's own; without one, words are learnt
    from all titles that the landed scorer has labelled."""
    out_dir = run_folder(spark, "score_headlines", root)
    articles = write_table(inputs.current_news(spark, root).select("symbol", "article_id", "title"),
                           f"{out_dir}/titles")
    if load_model is not None:
        return scoring.score_headlines(articles, load_model)
    return scoring.score_headlines(articles, learnt_scorer(spark, root, articles, out_dir))
