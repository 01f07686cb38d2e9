"""Scoring headlines, by a model of the caller's or by words learnt from labelled ones.

Titles are scored once each, however many articles and symbols share them.  The learnt
scorer is a table with a row for every word of the labelled titles (how likely each class
uses it), so it grows with them and is joined to the titles' words.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentibar.functions.sentiment import article_label
from sentibar.operators.news import delivery_rank

#: Order of a scorer's classes.
CLASSES = ("positive", "negative", "neutral")


class WordScorer(NamedTuple):
    """Log shares of the classes, and of each ``word`` in their titles (``weights``)."""

    shares: tuple[float, ...]
    words: DataFrame


#: Called once in each Python worker; returns a function from an array of titles to one
#: row of class probabilities per title, in the order of ``CLASSES``.
ModelLoader = Callable[[], Callable[[np.ndarray], np.ndarray]]


def title_words(title: Column) -> Column:
    return F.filter(F.split(F.lower(title), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def fit_scorer(labelled: DataFrame) -> WordScorer | None:
    """Learn the ``label`` (positive, negative or neutral) of ``title`` by naive Bayes.

    Rows with another label or a title without words are ignored; None when no
    row is left.
    """
    rows = labelled.select("label", title_words(F.col("title")).alias("words")).where(
        F.col("label").isin(*CLASSES) & (F.size("words") > 0))
    titles = rows.agg(*[F.count_if(F.col("label") == c) for c in CLASSES]).first()
    if not sum(titles):
        return None
    counts = (rows.select("label", F.explode("words").alias("word")).groupBy("word")
              .agg(*[F.count_if(F.col("label") == c).alias(c) for c in CLASSES]))
    *totals, size = counts.agg(*[F.sum(c) for c in CLASSES], F.count("word")).first()
    # Every class gets one more use of each word, so that no word excludes a class.
    weights = F.array(*[F.log((F.col(c) + 1) / F.lit(total + size)) for c, total in zip(CLASSES, totals)])
    return WordScorer(tuple(math.log((n + 1) / (sum(titles) + len(CLASSES))) for n in titles),
                      counts.select("word", weights.alias("weights")))


def _by_words(titles: DataFrame, scorer: WordScorer) -> DataFrame:
    words = titles.select("title_id", F.explode_outer(title_words(F.col("title"))).alias("word"))
    sums = words.join(scorer.words, "word", "left").groupBy("title_id").agg(
        *[F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)).alias(c) for i, c in enumerate(CLASSES)])
    scores = [F.col(c) + share for c, share in zip(CLASSES, scorer.shares)]
    sums = sums.withColumns(dict(zip(CLASSES, scores))).withColumn("top", F.greatest(*CLASSES))
    shares = F.array(*[F.exp(F.col(c) - F.col("top")) for c in CLASSES])
    return sums.select("title_id", shares.alias("p"))


def _by_model(titles: DataFrame, load: ModelLoader, batch_size: int) -> DataFrame:
    chances = predict_batch_udf(load, return_type=T.ArrayType(T.DoubleType()),
                                batch_size=batch_size)
    return titles.select("title_id", chances("title").alias("p"))


def score_titles(titles: DataFrame, scorer: WordScorer | ModelLoader,
                 batch_size: int = 256) -> DataFrame:
    """``title_id`` and the probability of each class for every row of ``title_id, title``.

    A learnt scorer gives titles without words the shares of the classes.
    """
    found = (_by_words(titles, scorer) if isinstance(scorer, WordScorer)
             else _by_model(titles, scorer, batch_size))
    whole = sum(F.col("p")[i] for i in range(len(CLASSES)))
    return found.select("title_id", *[(F.col("p")[i] / whole).alias(c) for i, c in enumerate(CLASSES)])


def unscored_articles(deliveries: DataFrame, probabilities: DataFrame, scorer: str) -> DataFrame:
    """``article_id, title, title_id`` of articles without probabilities from ``scorer``.

    The title is that of the latest delivery under any symbol; articles whose title is
    blank there, or that have no id, are left out.
    """
    usable = probabilities.where((F.col("model") == scorer) & F.col("positive").isNotNull())
    last = F.max(F.struct(delivery_rank(), "title")).alias("last")
    latest = (deliveries.where("article_id is not null").groupBy("article_id").agg(last)
              .select("article_id", "last.title"))
    return (latest.where(F.regexp_like("title", F.lit(r"\P{IsWhite_Space}")))
            .join(usable.select("article_id"), "article_id", "left_anti")
            .withColumn("title_id", F.sha2("title", 256)))


def score_headlines(articles: DataFrame, scorer: WordScorer | ModelLoader | None,
                    batch_size: int = 256) -> DataFrame:
    """``symbol, article_id``, the probability of each class and the likeliest as
    ``label``, from the title alone.

    ``scorer`` is a learnt one or loads a model, which then gets up to ``batch_size``
    titles at a time.  Titles that are NULL or without words get NULLs, as do all
    without a ``scorer``.
    """
    known = F.regexp_like("title", F.lit(r"[\p{L}\p{N}]"))
    rows = articles.select("symbol", "article_id", "title",
                           F.when(known, F.sha2("title", 256)).alias("title_id"))
    if scorer is None:
        return rows.select("symbol", "article_id",
                           *[F.lit(None).cast("double").alias(c) for c in CLASSES],
                           F.lit(None).cast("string").alias("label"))
    titles = (rows.where("title_id is not null").groupBy("title_id")
              .agg(F.any_value("title").alias("title")))
    return rows.join(score_titles(titles, scorer, batch_size), "title_id", "left").select(
        "symbol", "article_id", *CLASSES, article_label(*CLASSES).alias("label"))
