"""What was known at each day's close, and what it was worth.

A backtest takes the latest version of every signal, article and score.  Some came
after the close at which they would have been traded.  A record is known by a day's
close when its own closing day (the first day whose close is at or after it) isn't
later, so versions are compared by day, after all but each day's last are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentibar.functions.dates import closing_day, written_date
from sentibar.functions.signals import changed, override_signal
from sentibar.operators.backtest import backtest_ledger, long_enough
from sentibar.operators.news import delivery_rank
from sentibar.operators.sentiment import headline_probabilities, sentiment_scale
from sentibar.operators.signals import SERIES_KEYS


def signals_with_known(signals: DataFrame) -> DataFrame:
    """One row per symbol, model and date: the current ``predicted_signal``, and the one
    that was current at the date's close (``known_prediction``, NULL without any)."""
    record = F.struct("issued_at", "signal_id", "predicted_signal")
    in_time = closing_day(F.col("issued_at")) <= F.col("date")
    return (signals.groupBy(*SERIES_KEYS, "date")
            .agg(F.max(record).alias("last"), F.max(F.when(in_time, record)).alias("known"))
            .select(*SERIES_KEYS, "date", "last.predicted_signal",
                    F.col("known.predicted_signal").alias("known_prediction")))


def known_articles(deliveries: DataFrame) -> DataFrame:
    """``symbol, article_id, date`` of articles that at ``date``'s close were listed as
    published that day, whatever later deliveries say."""
    day = closing_day(F.col("delivered_at"))
    last = F.max(F.struct(delivery_rank(), "publish_text")).alias("last")
    versions = deliveries.groupBy("symbol", "article_id", day.alias("day")).agg(last).select(
        "symbol", "article_id", "day", written_date(F.col("last.publish_text")).alias("date"))
    until = F.lead("day").over(Window.partitionBy("symbol", "article_id").orderBy("day"))
    return (versions.withColumn("until", until)
            .where("day <= date and (until is null or until > date)")
            .select("symbol", "article_id", "date"))


def known_sentiment(deliveries: DataFrame, scores: DataFrame, scorer: str) -> DataFrame:
    """``symbol, date, sentiment_score`` from the articles and scores known at the close."""
    scores = scores.where(F.col("model") == scorer).withColumn("day", closing_day(F.col("scored_at")))
    scored = known_articles(deliveries).join(scores, "article_id").where("day <= date")
    chances = headline_probabilities(scored, keys=("symbol", "article_id", "date"))
    rows = chances.where("positive is not null").withColumn("comment_count", F.lit(0))
    return sentiment_scale(rows).select("symbol", "date", "sentiment_score")


def replay_audit(series: DataFrame, lower: float = -10.0, upper: float = 10.0) -> DataFrame:
    """Compare trading on what was known at each close with the backtest.

    ``series`` has ``predicted_signal`` and ``sentiment_score`` as they are now, and
    ``known_prediction`` and ``known_score`` as they were.  One row per symbol and
    model with two or more days: days on which the prediction, the override's
    decision and the traded signal differ, and the net return of either.
    """
    def traded(prediction, score):
        return override_signal(prediction, score, lower, upper)

    live, backtest = traded("known_prediction", "known_score"), traded("predicted_signal", "sentiment_score")
    flags = {"signal_changed": changed("known_prediction", "predicted_signal"),
             "news_changed": traded(F.lit(0), "known_score") != traded(F.lit(0), "sentiment_score"),
             "traded_changed": changed(live, backtest)}
    both = F.array(*[F.struct(F.lit(is_live).alias("live"), signal.alias("traded"))
                     for is_live, signal in ((True, live), (False, backtest))])
    rows = long_enough(series.repartition(*SERIES_KEYS), SERIES_KEYS).select(
        *SERIES_KEYS, "date", "close", *[flag.alias(name) for name, flag in flags.items()], F.inline(both))
    ledger = backtest_ledger(rows, (*SERIES_KEYS, "live"), signal="traded")

    def net_return(is_live: bool):
        own = F.struct(F.col("live") == is_live, "date")
        return F.max_by("accum_strategy_returns_tc", own) - 1

    return ledger.groupBy(*SERIES_KEYS).agg(
        F.count_if("live").alias("days"),
        F.count_if(F.expr("live and signal_changed")).alias("signal_changes"),
        F.count_if(F.expr("live and news_changed")).alias("news_changes"),
        F.count_if(F.expr("live and traded_changed")).alias("traded_changes"),
        net_return(True).alias("live_return_tc"), net_return(False).alias("backtest_return_tc"))
