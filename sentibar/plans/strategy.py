"""Jobs over model signals: current signals, backtests, overrides, sweeps and
evaluation against realised barrier labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibar.functions.dates import iso_instant
from sentibar.operators import backtest as bt
from sentibar.operators import closes
from sentibar.operators import evaluation as ev
from sentibar.operators import sentiment as sent
from sentibar.operators import signals as sig
from sentibar.functions.signals import override_signal
from sentibar.plans import inputs
from sentibar.plans.storage import write_table
from sentibar.session import run_folder
from sentibar.sources import landed

KEYS = list(sig.SERIES_KEYS)


def current_model_signals(spark: SparkSession, root: str) -> DataFrame:
    return inputs.current_signals(spark, root)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Full backtest ledger of every (symbol, model) signal series."""
    return bt.backtest_ledger(inputs.signal_series(spark, root), KEYS)


def forward_log_return(spark: SparkSession, root: str) -> DataFrame:
    series = inputs.signal_series(spark, root)
    return bt.forward_log_return(series, KEYS).select(*KEYS, "date", "close", "returns")


def strategy_returns(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).select(*KEYS, "date", "predicted_signal", "strategy_returns")


def trade_flags(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).select(*KEYS, "date", "trades")


def equity_curves(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).select(*KEYS, "date", "cum_returns", "cum_strategy_returns",
                                      "accum_buy_and_hold", "accum_strategy_returns")


def net_equity_curve(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).select(*KEYS, "date", "strategy_returns_tc",
                                      "accum_strategy_returns_tc")


def drawdown(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).select(*KEYS, "date", "drawdown")


def write_ledger(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    out = ledger(spark, root).select(*KEYS, "date", *bt.LEDGER_COLUMNS)
    return write_table(out, f"{out_dir}/ledger")  # the windows left each series together, in order


def backtest_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger keyed by (symbol, model, date) and return it."""
    return write_ledger(spark, root, run_folder(spark, "backtest_ledger", root))


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return bt.backtest_metrics(ledger(spark, root), KEYS)


def win_loss_stats(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root).select(*KEYS, "winning_trades", "losing_trades",
                                        "total_trades", "win_loss_ratio", "win_rate")


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root).select(*KEYS, "sharpe_ratio")


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root).select(*KEYS, "max_drawdown", "trough_date")


def final_returns(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root).select(*KEYS, "days", "final_return", "final_return_tc")


def benchmark_outperformance(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root).select(*KEYS, "buy_hold_return", "outperformance")


def write_metrics(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    out = _metrics(spark, root).select(*KEYS, *bt.METRIC_COLUMNS)
    return write_table(out, f"{out_dir}/metrics", keys=tuple(KEYS))


def backtest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One performance row per (symbol, model); writes the metrics table."""
    return write_metrics(spark, root, run_folder(spark, "backtest_metrics", root))


def signal_markers(spark: SparkSession, root: str) -> DataFrame:
    joined = sig.signal_bars(inputs.current_signals(spark, root),
                             inputs.clean_bars(spark, root, columns=("close", "high", "low")))
    return sig.signal_markers(joined)


def sentiment_override(spark: SparkSession, root: str) -> DataFrame:
    return sig.sentiment_override(inputs.signal_series(spark, root),
                                  inputs.daily_sentiment(spark, root), -10.0, 10.0)


def sweep(spark: SparkSession, root: str) -> DataFrame:
    grid = landed.read_override_grid(spark, root)
    return sig.threshold_sweep(inputs.signal_bars(spark, root),
                               inputs.daily_sentiment(spark, root), grid)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Every series under every override strategy; writes per-strategy metrics."""
    out_dir = run_folder(spark, "threshold_sweep", root)
    return write_table(sweep(spark, root), f"{out_dir}/strategy_metrics",
                       keys=("symbol", "model", "strategy"))


def news_override_strategy(spark: SparkSession, root: str) -> DataFrame:
    return sig.news_only_strategy(inputs.clean_bars(spark, root, columns=("close",)),
                                  inputs.daily_sentiment(spark, root))


def best_strategy_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return sig.best_strategy_per_symbol(sweep(spark, root))


def model_strategy_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return sig.model_strategy_leaderboard(sweep(spark, root))


def _label_pairs(signals: DataFrame, labels: DataFrame, signal: str) -> DataFrame:
    return (signals.select("symbol", "model", "date", F.col(signal).alias("prediction"))
            .join(labels.select("symbol", "date", F.col("label").alias("truth")),
                  ["symbol", "date"], "inner")
            .where(F.col("prediction").isNotNull() & F.col("truth").isNotNull()))


def _realised_labels(spark: SparkSession, root: str) -> DataFrame:
    return inputs.series(spark, root).select("symbol", "date", "label")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """External signals against realised barrier labels, all nine cells."""
    pairs = _label_pairs(inputs.current_signals(spark, root), _realised_labels(spark, root),
                         "predicted_signal")
    return ev.confusion_matrix(pairs, ["model"])


def classification_report(spark: SparkSession, root: str, lower: float = -10.0,
                          upper: float = 10.0) -> DataFrame:
    """Per model, raw (``base``) and sentiment-overridden (``pm10``) signals
    scored against realised barrier labels.

    Signals meet their bar, label and day score in one pass; the overridden
    variant only counts rows of backtestable series (two or more bars per
    symbol and model), as the override operates on those series.
    """
    labels = _realised_labels(spark, root)
    signals = inputs.current_signals(spark, root).select("symbol", "model", "date",
                                                         "predicted_signal")
    on_bars = sig.with_sentiment_score(signals.join(labels, ["symbol", "date"], "inner"),
                                       inputs.daily_sentiment(spark, root))
    on_bars = on_bars.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol",
                                                                                  "model")))
    adjusted = override_signal("predicted_signal", "sentiment_score", lower, upper)
    variants = F.array(
        F.struct(F.lit("base").alias("variant"), F.col("predicted_signal").alias("prediction")),
        F.struct(F.lit("pm10").alias("variant"), F.when(F.col("_n") >= 2, adjusted).alias("prediction")))
    pairs = (on_bars.select("model", F.col("label").alias("truth"),
                            F.explode(variants).alias("v"))
             .select("model", "truth", "v.variant", "v.prediction")
             .where(F.col("prediction").isNotNull() & F.col("truth").isNotNull()))
    return ev.classification_report(pairs, ["model", "variant"])


def sentiment_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, how a news day's score relates to the next day's return."""
    return sig.sentiment_return_correlation(inputs.clean_bars(spark, root, columns=("close",)),
                                            inputs.daily_sentiment(spark, root))


def strategy_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Position changes and cost drag of every series under every strategy."""
    grid = landed.read_override_grid(spark, root)
    ledger = sig.sweep_ledger(inputs.signal_bars(spark, root),
                              inputs.daily_sentiment(spark, root), grid)
    return sig.strategy_turnover(ledger)


def rolling_sharpe(spark: SparkSession, root: str) -> DataFrame:
    """63-row rolling Sharpe ratio of every (symbol, model) signal series."""
    return bt.rolling_sharpe(ledger(spark, root), KEYS).select(*KEYS, "date", "rolling_sharpe")


def sweep_rolling_sharpe(spark: SparkSession, root: str) -> DataFrame:
    """63-row rolling Sharpe ratio of every series under every grid strategy."""
    grid = landed.read_override_grid(spark, root)
    ledger = sig.sweep_ledger(inputs.signal_bars(spark, root),
                              inputs.daily_sentiment(spark, root), grid)
    return bt.rolling_sharpe(ledger, list(sig.SWEEP_KEYS)).select(
        *sig.SWEEP_KEYS, "date", "rolling_sharpe")


def override_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Returns after days of strong news, for every threshold of the grid."""
    return sig.override_event_study(inputs.clean_bars(spark, root, columns=("close",)),
                                    inputs.daily_sentiment(spark, root),
                                    landed.read_override_grid(spark, root))


def portfolio_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each model and override strategy traded equally over all its symbols; writes
    the portfolios' daily equity and returns their metrics."""
    keys, out_dir = ["model", "strategy"], run_folder(spark, "portfolio_backtest", root)
    ledger = sig.sweep_ledger(inputs.signal_bars(spark, root), inputs.daily_sentiment(spark, root),
                              landed.read_override_grid(spark, root))
    rows = write_table(ledger.select("symbol", *keys, "date", "returns", "strategy_returns",
                                     "strategy_returns_tc"), f"{out_dir}/ledger")
    equity = write_table(bt.portfolio_equity(bt.portfolio_days(rows, keys), keys),
                         f"{out_dir}/daily_equity", keys=(*keys, "date"))
    symbols = (rows.select(*keys, "symbol").distinct().groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("symbols")))
    return symbols.join(bt.portfolio_metrics(equity, keys), keys)


def close_aligned_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The override sweep with each article counted only from the first market close
    after it appeared, next to the sweep by publish day: a gain that vanishes rested on
    news too late to trade.  Writes the aligned daily sentiment by symbol and trading day.
    """
    out_dir = run_folder(spark, "close_aligned_sweep", root)
    bars = inputs.clean_bars(spark, root, columns=("close",))
    scored = write_table(
        sent.scored_news(inputs.current_news(spark, root), inputs.probabilities(spark, root),
                         inputs.SCORER, extra=("publish_text",)), f"{out_dir}/scored_news")
    aligned = sent.daily_sentiment(closes.on_trading_days(scored, bars, iso_instant("publish_text")))
    aligned = write_table(aligned, f"{out_dir}/aligned_sentiment", keys=("symbol", "date"))
    return sig.compare_timing(sig.signal_bars(inputs.current_signals(spark, root), bars),
                              sent.daily_sentiment(scored), aligned,
                              landed.read_override_grid(spark, root))
