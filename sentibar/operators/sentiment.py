"""Headline probabilities and the daily sentiment rollup.

The rollup is a single grouped aggregate per (symbol, publish day) - counts,
probability and comment sums, and per-label counts - with everything else
derived from those few numbers, so skewed symbols are partially aggregated
on the map side and no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentibar.functions import sentiment as S
from sentibar.functions.numeric import round_half_even

# Sentiment classes in alphabetical order (used for maps and tie lists).
CLASSES_ALPHABETICAL = ("negative", "neutral", "positive")


def headline_probabilities(scores: DataFrame,
                           keys: tuple[str, ...] = ("article_id", "model")) -> DataFrame:
    """One row per ``keys``: the latest scoring's softmax probabilities and
    label.  Non-finite logits give NULL probabilities."""
    logits = F.struct("logit_positive", "logit_negative", "logit_neutral")
    latest = (scores.groupBy(*keys)
              .agg(F.max_by(logits, F.col("scored_at")).alias("l"),
                   F.max("scored_at").alias("scored_at")))
    probs = latest.withColumn(
        "p", S.softmax3(F.col("l.logit_positive"), F.col("l.logit_negative"),
                        F.col("l.logit_neutral")))
    return probs.select(
        *keys,
        F.col("p.positive").alias("positive"), F.col("p.negative").alias("negative"),
        F.col("p.neutral").alias("neutral"),
        S.article_label(F.col("p.positive"), F.col("p.negative"),
                        F.col("p.neutral")).alias("label"),
        "scored_at")


def scorer_probabilities(scores: DataFrame, scorer: str) -> DataFrame:
    """``headline_probabilities`` of one scorer, grouped by article alone, so that a join
    on the article needs no further shuffle."""
    one = headline_probabilities(scores.where(F.col("model") == scorer), ("article_id",))
    return one.withColumn("model", F.lit(scorer))


def scored_news(articles: DataFrame, probabilities: DataFrame,
                scorer: str = "headline-v1", extra: tuple[str, ...] = ()) -> DataFrame:
    """Current articles with a publish date, joined to one scorer's
    probabilities on article id; unmatched or unscored articles are left out.
    An article listed under two symbols counts once for each.  ``extra`` names
    further columns of the articles to carry."""
    probs = (probabilities.where((F.col("model") == scorer) & F.col("positive").isNotNull())
             .select("article_id", "positive", "negative", "neutral", "label"))
    arts = (articles.where(F.col("publish_date").isNotNull())
            .select("symbol", "article_id", F.col("publish_date").alias("date"),
                    "comment_count", *extra))
    return arts.join(probs, "article_id", "inner")


def _exact_sum(column: str) -> Column:
    """Sum of probabilities that doesn't depend on the order of the rows."""
    return F.sum(F.col(column).try_cast("decimal(20,18)")).cast("double").alias(f"sum_{column}")


def _daily_aggregates(scored: DataFrame) -> DataFrame:
    label = F.col("label")
    return (scored.groupBy("symbol", "date")
            .agg(F.count(F.lit(1)).alias("article_count"),
                 *[_exact_sum(c) for c in ("positive", "negative", "neutral")],
                 F.coalesce(F.sum("comment_count"), F.lit(0)).cast("bigint")
                 .alias("total_comments"),
                 *[F.count_if(label == c).alias(f"n_{c}") for c in CLASSES_ALPHABETICAL]))


def _votes(df: DataFrame) -> DataFrame:
    counts = {c: F.col(f"n_{c}") for c in CLASSES_ALPHABETICAL}
    top = F.greatest(*counts.values())
    winners = F.filter(
        F.array(*[F.when(counts[c] == top, F.lit(c)) for c in CLASSES_ALPHABETICAL]),
        lambda x: x.isNotNull())
    voted = (F.when(F.size(winners) == 1, F.element_at(winners, 1))
             .otherwise(F.concat(F.lit("tie:"), F.array_join(winners, ","))))
    dist = F.map_filter(
        F.create_map(*[x for c in CLASSES_ALPHABETICAL for x in (F.lit(c), counts[c])]),
        lambda k, v: v > 0)
    return df.withColumns({"voted_label": voted, "label_distribution": dist})


def _probabilities(df: DataFrame) -> DataFrame:
    total = F.col("sum_positive") + F.col("sum_negative") + F.col("sum_neutral")
    return df.withColumns({
        f"prob_{c}": round_half_even(F.try_divide(F.col(f"sum_{c}"), total), 3)
        for c in ("positive", "negative", "neutral")})


def _scale(df: DataFrame) -> DataFrame:
    score = S.sentiment_score("prob_positive", "prob_negative", "prob_neutral")
    df = df.withColumns({
        "majority_label": S.majority_label("prob_positive", "prob_negative", "prob_neutral"),
        "sentiment_score": score})
    return df.withColumn("sentiment_interpretation",
                         S.sentiment_interpretation("sentiment_score"))


def daily_news_totals(scored: DataFrame) -> DataFrame:
    return _daily_aggregates(scored).select(
        "symbol", "date", "article_count", "sum_positive", "sum_negative", "sum_neutral",
        "total_comments")


def daily_label_votes(scored: DataFrame) -> DataFrame:
    return _votes(_daily_aggregates(scored)).select(
        "symbol", "date", "voted_label", "label_distribution")


def daily_probabilities(scored: DataFrame) -> DataFrame:
    return _probabilities(_daily_aggregates(scored)).select(
        "symbol", "date", "prob_positive", "prob_negative", "prob_neutral")


def sentiment_scale(scored: DataFrame) -> DataFrame:
    return _scale(_probabilities(_daily_aggregates(scored))).select(
        "symbol", "date", "majority_label", "sentiment_score", "sentiment_interpretation")


DAILY_SENTIMENT_COLUMNS = [
    "symbol", "date", "prob_neutral", "prob_positive", "prob_negative", "total_comments",
    "voted_label", "article_count", "label_distribution", "majority_label",
    "sentiment_score", "sentiment_interpretation"]


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """One sentiment row per (symbol, publish day) with at least one scored
    article: probabilities, votes, counts, comments, score and description."""
    rolled = _scale(_probabilities(_votes(_daily_aggregates(scored))))
    return rolled.select(*DAILY_SENTIMENT_COLUMNS)


def sentiment_score_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate per-symbol quantiles of daily scores (news days only).

    ``percentile_approx`` keeps a bounded sketch per group, so even a symbol
    holding most of the news never collects its scores in one place.
    """
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    est = F.percentile_approx("sentiment_score", qs, accuracy)
    out = (daily.where(F.col("sentiment_score").isNotNull())
           .groupBy("symbol")
           .agg(F.count(F.lit(1)).alias("days"), est.alias("q")))
    names = ["q05", "q25", "q50", "q75", "q95"]
    return out.select("symbol", "days",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
