"""Jobs that question a backtest: luck, hindsight, late records, and whether news
and its scorer tell anything about returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar.functions.dates import iso_instant
from sentibar.operators import closes, comparison, hindsight, replay
from sentibar.operators import sentiment as sent
from sentibar.operators import signals as sig
from sentibar.plans import inputs
from sentibar.plans.storage import write_table
from sentibar.session import run_folder
from sentibar.sources import landed


def _sweep_ledger(spark: SparkSession, root: str) -> DataFrame:
    return sig.sweep_ledger(inputs.signal_bars(spark, root), inputs.daily_sentiment(spark, root),
                            landed.read_override_grid(spark, root))


def walk_forward_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Each month traded with the override strategy that had earned most until then."""
    return hindsight.walk_forward_choice(_sweep_ledger(spark, root))


def strategy_luck_test(spark: SparkSession, root: str) -> DataFrame:
    """Every strategy's return next to those of its signals shifted in time."""
    return hindsight.luck_test(_sweep_ledger(spark, root))


def live_replay_audit(spark: SparkSession, root: str) -> DataFrame:
    """What the overridden signals earn with what was known at each close, next to the
    backtest on records as they are now."""
    known = replay.known_sentiment(inputs.deliveries(spark, root),
                                   landed.read_article_scores(spark, root), inputs.SCORER)
    signals = replay.signals_with_known(landed.read_model_signals(spark, root))
    series = signals.join(inputs.clean_bars(spark, root, columns=("close",)), ["symbol", "date"])
    then = sig.with_sentiment_score(series, known).withColumnRenamed("sentiment_score", "known_score")
    return replay.replay_audit(sig.with_sentiment_score(then, inputs.daily_sentiment(spark, root)))


def sentiment_sorted_returns(spark: SparkSession, root: str) -> DataFrame:
    """Next-day returns of stocks sorted by the news known at each close."""
    bars = inputs.clean_bars(spark, root, columns=("close",))
    scored = sent.scored_news(inputs.current_news(spark, root), inputs.probabilities(spark, root),
                              inputs.SCORER, extra=("publish_text",))
    dated = closes.on_trading_days(scored, bars, iso_instant(F.col("publish_text")))
    return comparison.sentiment_sorted_returns(bars, sent.daily_sentiment(dated))


def scorer_upgrade_report(spark: SparkSession, root: str, old: str = inputs.SCORER,
                          new: str = "headline-v2") -> DataFrame:
    """How daily sentiment and overrides change when ``new`` scores the headlines."""
    scored = comparison.scored_twice(inputs.current_news(spark, root),
                                     inputs.probabilities(spark, root), old, new)
    out_dir = run_folder(spark, "scorer_upgrade_report", root)
    return comparison.compare_scorers(write_table(scored, f"{out_dir}/scored_twice"))
