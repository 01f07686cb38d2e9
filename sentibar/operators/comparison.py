"""Comparing news sentiment across scorers and across stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentibar.functions.signals import override_signal
from sentibar.operators.sentiment import sentiment_scale

_SCORES = ("positive", "negative", "neutral", "label")


def scored_twice(articles: DataFrame, probabilities: DataFrame, old: str, new: str) -> DataFrame:
    """Dated articles that both scorers have scored, with the structs ``old`` and ``new`` of
    their probabilities and labels.  An article under two symbols counts for each."""
    known = probabilities.where(F.col("model").isin(old, new) & F.col("positive").isNotNull())
    values = F.struct(*_SCORES)
    both = (known.groupBy("article_id")
            .agg(F.max(F.when(F.col("model") == old, values)).alias("old"),
                 F.max(F.when(F.col("model") == new, values)).alias("new"))
            .where("old is not null and new is not null"))
    dated = articles.where("publish_date is not null").select(
        "symbol", "article_id", F.col("publish_date").alias("date"), "comment_count")
    return dated.join(both, "article_id")


def compare_scorers(scored: DataFrame, lower: float = -10.0, upper: float = 10.0) -> DataFrame:
    """What changes per symbol when daily sentiment of the articles in ``scored`` (see
    ``scored_twice``) comes from the new scorer.

    ``articles`` and ``label_changes`` count articles; ``days`` publish days;
    ``mean_change`` is the mean absolute difference of a day's scores, and
    ``override_changes`` counts days on which signals would be overridden differently.
    """
    def daily(scorer: str) -> DataFrame:
        rows = scored.select("symbol", "date", "comment_count", f"{scorer}.*")
        return sentiment_scale(rows).select("symbol", "date", F.col("sentiment_score").alias(scorer))

    forced = [override_signal(F.lit(0), scorer, lower, upper) for scorer in ("old", "new")]
    days = daily("old").join(daily("new"), ["symbol", "date"]).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("old") - F.col("new"))).alias("mean_change"),
        F.count_if(forced[0] != forced[1]).alias("override_changes"))
    articles = scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("old.label") != F.col("new.label")).alias("label_changes"))
    return articles.join(days, "symbol").select(
        "symbol", "articles", "label_changes", "days", "mean_change", "override_changes")


def sentiment_sorted_returns(clean: DataFrame, daily: DataFrame, groups: int = 5) -> DataFrame:
    """Sort each day's symbols by sentiment into ``groups`` and compare what they earn until
    their next bar.

    One row per group (the last has the best news) and one for the difference between
    the last and the first: days, mean daily return and its t value (NULL when returns
    don't vary).  Symbols with equal scores share a group.  A symbol without a positive
    close on both days only counts for the sizes of the groups.

    Symbols are summed up by date and score first: as scores have one decimal, what is
    ranked doesn't grow with the number of symbols.
    """
    after = F.lead("close").over(Window.partitionBy("symbol").orderBy("date"))
    returns = clean.select("symbol", "date", F.when(
        (F.col("close") > 0) & (after > 0), after / F.col("close") - 1).alias("earned"))
    scores = (daily.select("symbol", "date", "sentiment_score").join(returns, ["symbol", "date"])
              .groupBy("date", "sentiment_score")
              .agg(F.count(F.lit(1)).alias("same"), F.count("earned").alias("counted"),
                   F.sum("earned").alias("earned")))
    day = Window.partitionBy("date")
    up_to = day.orderBy("sentiment_score").rowsBetween(Window.unboundedPreceding, 0)
    # The middle of the equal scores' places decides, in whole numbers.
    scores = scores.withColumns({"middle": 2 * F.sum("same").over(up_to) - F.col("same"),
                                 "n": F.sum("same").over(day)})
    group = F.expr(f"1 + ({groups} * middle) div (2 * n)")
    of = [F.sum(F.when(F.col("group") == g, F.col("earned")))
          / F.sum(F.when((F.col("group") == g) & (F.col("counted") > 0), F.col("counted")))
          for g in range(1, groups + 1)]
    days = scores.withColumn("group", group).groupBy("date").agg(
        *[mean.alias(str(g)) for g, mean in enumerate(of, 1)])
    spread = (f"{groups}-1", F.col(str(groups)) - F.col("1"))
    named = [(str(g), F.col(str(g))) for g in range(1, groups + 1)] + [spread]
    rows = days.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("sentiment_group"), value.alias("earned")) for name, value in named])))
    deviation = F.when(F.min("earned") < F.max("earned"), F.stddev_samp("earned"))
    count = F.count("earned")
    return rows.where("earned is not null").groupBy("sentiment_group").agg(
        count.alias("days"), F.avg("earned").alias("mean_return"),
        F.try_divide(F.avg("earned") * F.sqrt(count), deviation).alias("t_value"))
