"""Model signals: current versions, sentiment overrides and strategy sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentibar.functions.signals import changed, override_signal
from sentibar.operators.align import aligned_rows, inside_window
from sentibar.operators.backtest import (METRIC_COLUMNS, backtest_ledger, backtest_metrics,
                                         long_enough)

SERIES_KEYS = ("symbol", "model")
SWEEP_KEYS = ("symbol", "model", "strategy")


def current_model_signals(signals: DataFrame) -> DataFrame:
    """One row per (symbol, model, date): the latest-issued record (ties to the
    larger signal id), its signal as issued (NULL included), and how many
    times the key was restated.  Restatements and repeats collapse in a
    partially applied aggregate."""
    best = F.max(F.struct("issued_at", "signal_id", "predicted_signal"))
    return (signals.groupBy("symbol", "model", "date")
            .agg(best.alias("b"), (F.count(F.lit(1)) - 1).alias("restatements"))
            .select("symbol", "model", "date",
                    F.col("b.predicted_signal").alias("predicted_signal"),
                    F.col("b.signal_id").alias("signal_id"),
                    F.col("b.issued_at").alias("issued_at"),
                    F.col("restatements").cast("bigint").alias("restatements")))


def signal_bars(current: DataFrame, clean: DataFrame) -> DataFrame:
    """Current signals inner-joined to clean bars on (symbol, date)."""
    bars = clean.select("symbol", "date", *[c for c in ("close", "high", "low")
                                             if c in clean.columns])
    return current.select("symbol", "model", "date", "predicted_signal").join(
        bars, ["symbol", "date"], "inner")


def signal_series(current: DataFrame, clean: DataFrame) -> DataFrame:
    """Backtestable series: signal bars of (symbol, model) keys with at least
    two rows; shorter series are left out without failing the job."""
    return long_enough(signal_bars(current, clean), SERIES_KEYS)


def with_sentiment_score(series: DataFrame, daily: DataFrame) -> DataFrame:
    """Attach the day's sentiment score, 0 when the day has no sentiment row."""
    scores = daily.select("symbol", "date", F.col("sentiment_score").alias("_score"))
    return (series.join(scores, ["symbol", "date"], "left")
            .withColumn("sentiment_score", F.coalesce(F.col("_score"), F.lit(0.0)))
            .drop("_score"))


def sentiment_override(series: DataFrame, daily: DataFrame, lower: float | None = -10.0,
                       upper: float | None = 10.0) -> DataFrame:
    """Override each day's signal on strong news: -1 below ``lower``, 1 above
    ``upper`` (both strict), else the model's signal."""
    scored = with_sentiment_score(series, daily)
    adjusted = override_signal("predicted_signal", "sentiment_score", lower, upper)
    return (scored.withColumn("adjusted_signal", adjusted)
            .withColumn("changed", changed("predicted_signal", "adjusted_signal"))
            .select("symbol", "model", "date", "predicted_signal", "sentiment_score",
                    "adjusted_signal", "changed"))


def with_strategies(scored: DataFrame, grid: DataFrame) -> DataFrame:
    """One copy of each series row per override strategy of ``grid``.

    Evaluating every strategy on every series is the purpose, so each pair of
    them is made, for a grid of any length.  Spark sends the grid to the series
    while it is small, and rows then fan out where they are.
    """
    return scored.crossJoin(grid.select("strategy", "lower", "upper"))


def threshold_sweep(series: DataFrame, daily: DataFrame, grid: DataFrame) -> DataFrame:
    """Backtest every series under every override strategy in one job: one
    row per (symbol, model, strategy) with the number of changed signals and
    all backtest metrics.  ``base`` (no thresholds) reproduces the model."""
    return sweep_metrics(sweep_ledger(series, daily, grid))


def sweep_ledger(series: DataFrame, daily: DataFrame, grid: DataFrame) -> DataFrame:
    """Ledger of every (symbol, model) series under every grid strategy."""
    return strategy_ledger(with_sentiment_score(series, daily), grid)


def strategy_ledger(scored: DataFrame, grid: DataFrame,
                    keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """As ``sweep_ledger``, for series that hold the day's ``sentiment_score``.
    ``keys`` tell series apart.

    Rows are clustered by those keys once, before the strategy fan-out:
    the short-series filter, the ledger windows over them and the
    strategy and the metrics aggregate all reuse that partitioning, so the
    fanned-out rows are never shuffled.
    """
    scored = with_strategies(long_enough(scored.repartition(*keys), keys), grid)
    adjusted = override_signal("predicted_signal", "sentiment_score",
                               F.col("lower"), F.col("upper"))
    staged = (scored.withColumn("model_signal", F.col("predicted_signal"))
              .withColumn("predicted_signal", adjusted)
              .withColumn("changed", changed("model_signal", "predicted_signal")))
    return backtest_ledger(staged, (*keys, "strategy"))


def sweep_metrics(ledger: DataFrame) -> DataFrame:
    out = backtest_metrics(ledger, SWEEP_KEYS,
                           extra=[F.count_if(F.col("changed")).alias("changed")])
    return out.select(*SWEEP_KEYS, "changed", *METRIC_COLUMNS)


def forced_sweep(series: DataFrame, grid: DataFrame) -> DataFrame:
    """Backtest one signal series per symbol under every strategy of ``grid``, with the
    number of its days, of signals set by a threshold and of signals so changed."""
    ledger = strategy_ledger(series, grid, ("symbol",))
    score = F.col("sentiment_score")
    forced = (score < F.col("lower")) | (score > F.col("upper"))
    counts = [F.count_if(forced).alias("forced"), F.count_if(F.col("changed")).alias("changed")]
    return backtest_metrics(ledger, ("symbol", "strategy"), extra=counts).select(
        "symbol", "strategy", "days", "forced", "changed", *METRIC_COLUMNS)


def compare_timing(series: DataFrame, daily: DataFrame, aligned: DataFrame,
                   grid: DataFrame) -> DataFrame:
    """What the sweep earns when news counts from the first close after it (``aligned``)
    and on the day it was published (``daily``).

    One row per (symbol, model, strategy): signals changed by aligned scores and the
    net return under either timing.  Both scores are traded in one pass, as series of
    their own.
    """
    scored = with_sentiment_score(series, daily).withColumnRenamed("sentiment_score", "_publish_day")
    scored = with_sentiment_score(scored, aligned)
    timings = F.array(*[F.struct(F.lit(name).alias("timing"), F.col(score).alias("sentiment_score"))
                        for name, score in (("close", "sentiment_score"), ("publish_day", "_publish_day"))])
    both = scored.select("symbol", "model", "date", "close", "predicted_signal", F.inline(timings))
    ledger = strategy_ledger(both, grid, (*SERIES_KEYS, "timing"))
    metrics = backtest_metrics(ledger, (*SWEEP_KEYS, "timing"),
                               extra=[F.count_if(F.col("changed")).alias("changed")])
    at_close = F.col("timing") == "close"
    net = F.col("final_return_tc")
    return metrics.groupBy(*SWEEP_KEYS).agg(
        F.max(F.when(at_close, F.col("changed"))).alias("changed"),
        F.max(F.when(at_close, net)).alias("tradable_return_tc"),
        F.max(F.when(~at_close, net)).alias("publish_day_return_tc"))


def signal_markers(bars_with_signals: DataFrame) -> DataFrame:
    """Chart markers: buys priced at low x 0.99, sells at high x 1.01."""
    s = F.col("predicted_signal")
    return (bars_with_signals.where(s.isin(1, -1))
            .select("symbol", "model", "date",
                    F.when(s == 1, F.lit("buy")).otherwise(F.lit("sell")).alias("side"),
                    F.when(s == 1, F.col("low") * F.lit(0.99))
                    .otherwise(F.col("high") * F.lit(1.01)).alias("marker_price")))


def best_strategy_per_symbol(sweep: DataFrame) -> DataFrame:
    """Per (symbol, model): the strategy with the highest net return (ties to
    the alphabetically smallest name) and its gain over ``base``."""
    best = F.min(F.struct((-F.col("final_return_tc")).alias("neg"), F.col("strategy")))
    base = F.max(F.when(F.col("strategy") == "base", F.col("final_return_tc")))
    out = sweep.groupBy("symbol", "model").agg(best.alias("b"), base.alias("base_final_return_tc"))
    best_tc = -F.col("b.neg")
    return out.select("symbol", "model", F.col("b.strategy").alias("best_strategy"),
                      best_tc.alias("best_final_return_tc"), "base_final_return_tc",
                      (best_tc - F.col("base_final_return_tc")).alias("improvement"))


def model_strategy_leaderboard(sweep: DataFrame) -> DataFrame:
    """Per (model, strategy) across symbols: mean net return and Sharpe, the
    share of symbols beating buy-and-hold and total changed signals, ranked
    within each model."""
    agg = sweep.groupBy("model", "strategy").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.avg("final_return_tc").alias("mean_final_return_tc"),
        F.avg("sharpe_ratio").alias("mean_sharpe"),
        F.avg(F.when(F.col("outperformance") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .alias("beat_share"),
        F.sum("changed").cast("bigint").alias("total_changed"))
    # Means of equal returns summed in a different order can differ in the
    # last bits; rank on 12 decimals so such strategies tie and fall back to
    # the name order.
    key = F.round(F.col("mean_final_return_tc"), 12)
    w = Window.partitionBy("model").orderBy(key.desc(), F.asc("strategy"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def news_only_strategy(clean: DataFrame, daily: DataFrame, lower: float = -10.0,
                       upper: float = 10.0) -> DataFrame:
    """Trade only on strong news, flat otherwise, per symbol.

    Each symbol's clean bars are clipped to the dates both bars and daily
    sentiment cover; the signal is -1 below ``lower``, 1 above ``upper``,
    else 0.  Returns one metrics row per symbol.  Bars and daily rows are
    aligned by symbol with one shuffle, and the backtest windows and metrics
    reuse that partitioning.
    """
    rows = aligned_rows(clean.select("symbol", "date", "close"),
                        daily.select("symbol", "date", "sentiment_score"))
    bars = (inside_window(rows).where(F.col("_price"))
            .withColumn("sentiment_score", F.coalesce("sentiment_score", F.lit(0.0))))
    signal = override_signal(F.lit(0), "sentiment_score", lower, upper)
    series = long_enough(bars.select("symbol", "date", "close", signal.alias("predicted_signal")),
                         ("symbol",))
    ledger = backtest_ledger(series, ("symbol",))
    return backtest_metrics(ledger, ("symbol",)).select("symbol", *METRIC_COLUMNS)


def sentiment_return_correlation(clean: DataFrame, daily: DataFrame) -> DataFrame:
    """Per symbol: Pearson correlation of a news day's sentiment score with
    the next trading day's close-to-close log return, over news days that are
    trading days (NULL with fewer than two such days or no variation)."""
    w = Window.partitionBy("symbol").orderBy("date")
    nxt = F.lead("close", 1).over(w)
    rets = clean.select("symbol", "date", F.when((F.col("close") > 0) & (nxt > 0),
                                                 F.log(nxt / F.col("close"))).alias("next_return"))
    days = daily.select("symbol", "date", "sentiment_score")
    joined = rets.join(days, ["symbol", "date"], "inner").where(
        F.col("next_return").isNotNull() & F.col("sentiment_score").isNotNull())
    return joined.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("news_days"),
        F.corr("sentiment_score", "next_return").alias("correlation"),
        F.avg("next_return").alias("mean_next_return"))


def strategy_turnover(ledger: DataFrame, periods: int = 252) -> DataFrame:
    """Per (symbol, model, strategy): position changes, changes per year and
    the cost drag (gross minus net final return)."""
    agg = ledger.groupBy(*SWEEP_KEYS).agg(
        F.sum("trades").cast("bigint").alias("position_changes"),
        F.count(F.lit(1)).alias("days"),
        F.max_by(F.struct("accum_strategy_returns", "accum_strategy_returns_tc"),
                 F.col("date")).alias("_last"))
    return agg.select(
        *SWEEP_KEYS, "position_changes", "days",
        (F.col("position_changes") * F.lit(float(periods)) / F.col("days"))
        .alias("changes_per_year"),
        (F.col("_last.accum_strategy_returns") - F.col("_last.accum_strategy_returns_tc"))
        .alias("cost_drag"))


def override_event_study(clean: DataFrame, daily: DataFrame, grid: DataFrame) -> DataFrame:
    """Per symbol and threshold: mean log returns one and five bars after days whose
    sentiment lies beyond it.

    Thresholds are the distinct limits of ``grid``; a day is an event for every
    one it crosses.  Events without a positive close on either end don't count
    for that mean; it is NULL when none are left.
    """
    w = Window.partitionBy("symbol").orderBy("date")

    def later(bars: int):
        end = F.lead("close", bars).over(w)
        return F.when((F.col("close") > 0) & (end > 0), F.log(end / F.col("close")))

    returns = clean.select("symbol", "date", later(1).alias("one"), later(5).alias("five"))
    days = returns.join(daily.select("symbol", "date", "sentiment_score"), ["symbol", "date"])
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("threshold"))
                      for side in ("lower", "upper")])
    limits = grid.select(F.inline(sides)).where("threshold is not null").distinct()
    score, limit = F.col("sentiment_score"), F.col("threshold")
    crossed = F.when(F.col("side") == "lower", score < limit).otherwise(score > limit)
    return (days.crossJoin(limits).where(crossed).groupBy("symbol", "side", "threshold")
            .agg(F.count(F.lit(1)).alias("events"), F.avg("one").alias("next_day_return"),
                 F.avg("five").alias("five_day_return")))
