"""Scores for headlines that the landed scorer left out.

Scores are kept for each model, article and title, so a later run only scores
titles that its model has never seen.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar.functions.sentiment import article_label
from sentibar.operators import scoring
from sentibar.plans import inputs, news
from sentibar.plans.storage import write_table
from sentibar.session import run_folder
from sentibar.sources import landed
from sentibar.streaming.changelog import ChangeLog

_KEYS = ["article_id", "title_id"]
_CHANCES = list(scoring.CLASSES)


def _scored(spark: SparkSession, root: str, titles: DataFrame, out_dir: str,
            load_model: scoring.ModelLoader | None) -> DataFrame:
    """``title_id`` and probabilities of ``titles``; equal ones when no model is given and
    there are no labels to learn from."""
    scorer = load_model or news.learnt_scorer(spark, root, inputs.current_news(spark, root).select(
        "article_id", "title"), out_dir)
    if scorer is None:
        return titles.select("title_id", *[F.lit(1 / len(_CHANCES)).alias(c) for c in _CHANCES])
    return scoring.score_titles(titles, scorer)


def score_new_headlines(spark: SparkSession, root: str, load_model: scoring.ModelLoader | None = None,
                        model_name: str | None = None) -> DataFrame:
    """Score the articles that have no usable score yet, each title once per model.

    ``load_model`` gives a model of the caller's own, known by ``model_name`` in later
    runs.  Without one, words are learnt from the labelled titles, anew once the landed
    tables have changed.  Articles with equal titles get equal scores.
    """
    if (load_model is None) != (model_name is None):
        raise ValueError("a model needs a name, and a name a model")
    if model_name is None:
        tables = ("news_pages", "news_feed", "article_scores")
        folder = f"words_{landed.version(spark, root, tables)}"
    else:
        folder = f"model_{quote(model_name, safe='')}"
    out_dir = run_folder(spark, "score_new_headlines", root)
    wanted = write_table(scoring.unscored_articles(
        inputs.deliveries(spark, root), inputs.probabilities(spark, root), inputs.SCORER),
        f"{out_dir}/unscored")

    log = ChangeLog(spark, run_folder(spark, "new_headline_scores", root, folder), _KEYS)
    stored = log.current()
    fresh = wanted if stored is None else wanted.join(stored.select(*_KEYS), _KEYS, "left_anti")
    if stored is None or not fresh.isEmpty():
        titles = fresh.groupBy("title_id").agg(F.any_value("title").alias("title"))
        known = None
        if stored is not None:
            known = stored.select("title_id", *_CHANCES).dropDuplicates(["title_id"])
            titles = titles.join(known, "title_id", "left_anti")
        titles = write_table(titles, f"{out_dir}/titles")
        scores = known
        if known is None or not titles.isEmpty():
            new = _scored(spark, root, titles, out_dir, load_model)
            scores = new if known is None else known.unionByName(new)
        rows = fresh.select(*_KEYS).join(scores, "title_id").withColumn("model", F.lit(folder))
        log.write(rows, max(log.batches(), default=0) + 1)
    return wanted.join(log.current().select(*_KEYS, *_CHANCES), _KEYS).select(
        "article_id", "title", *_CHANCES, article_label(*_CHANCES).alias("label"))
