"""Strategy backtests over many series at once.

A series is one key - (symbol, model) or (symbol, model, strategy) - ordered
by date, with a close and a signal (1 long, 0 flat, -1 short).  The ledger
is a chain of window expressions over one ``partitionBy(keys).orderBy(date)``
spec and the metrics are one grouped aggregate on the same keys, so the
whole backtest costs a single exchange however many symbols, models and
strategies run together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentibar.operators.series import running, series_window

TRADING_DAYS = 252
RISK_FREE = 0.02
COST = 0.001

LEDGER_COLUMNS = ["close", "predicted_signal", "returns", "strategy_returns", "cum_returns",
                  "cum_strategy_returns", "accum_buy_and_hold", "accum_strategy_returns",
                  "trades", "strategy_returns_tc", "accum_strategy_returns_tc", "drawdown"]

METRIC_COLUMNS = ["win_loss_ratio", "sharpe_ratio", "max_drawdown", "total_trades",
                  "winning_trades", "losing_trades", "win_rate", "final_return",
                  "final_return_tc", "buy_hold_return", "outperformance"]


def long_enough(df: DataFrame, keys: Sequence[str], min_rows: int = 2) -> DataFrame:
    """Drop series shorter than ``min_rows`` (they cannot be backtested) without
    failing the job for the other keys."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn("_n", n).where(F.col("_n") >= min_rows).drop("_n")


def forward_log_return(df: DataFrame, keys: Sequence[str], close: str = "close") -> DataFrame:
    """``ln(next close / close)``; 0 on the last row and when either close is
    NULL or not positive."""
    c = F.col(close)
    nxt = F.lead(c, 1).over(series_window(keys))
    ok = (c > 0) & (nxt > 0)
    return df.withColumn("returns", F.coalesce(F.when(ok, F.log(nxt / c)), F.lit(0.0)))


def backtest_ledger(df: DataFrame, keys: Sequence[str], signal: str = "predicted_signal",
                    cost: float = COST) -> DataFrame:
    """Daily ledger: returns, strategy returns, trades, costs, equity and drawdown.

    * ``strategy_returns`` = signal x next-day log return, 0 for a NULL signal.
    * ``trades`` = 1 when the signal differs from the previous row's (NULL is
      its own value); the first row always trades; a 1 -> -1 flip counts once.
    * costs are charged in log space: ``strategy_returns - trades * cost``.
    * ``drawdown`` is taken on the gross curve from its running peak, which
      starts at the first row's equity (not at 1).
    """
    w, run = series_window(keys), running(keys)
    s = F.col(signal)
    staged = forward_log_return(df, keys)
    staged = staged.withColumns({
        "strategy_returns": F.coalesce(s * F.col("returns"), F.lit(0.0)),
        "trades": F.when(F.lag(F.lit(1), 1).over(w).isNull(), F.lit(1))
                   .when(s.eqNullSafe(F.lag(s, 1).over(w)), F.lit(0))
                   .otherwise(F.lit(1)).cast("int"),
    })
    staged = staged.withColumn(
        "strategy_returns_tc", F.col("strategy_returns") - F.col("trades") * F.lit(cost))
    staged = staged.withColumns({
        "cum_returns": F.sum("returns").over(run),
        "cum_strategy_returns": F.sum("strategy_returns").over(run),
        "_cum_tc": F.sum("strategy_returns_tc").over(run),
    })
    staged = staged.withColumns({
        "accum_buy_and_hold": F.exp("cum_returns"),
        "accum_strategy_returns": F.exp("cum_strategy_returns"),
        "accum_strategy_returns_tc": F.exp("_cum_tc"),
    }).drop("_cum_tc")
    peak = F.max("accum_strategy_returns").over(run)
    return staged.withColumn("drawdown", F.col("accum_strategy_returns") / peak - F.lit(1.0))


def backtest_metrics(ledger: DataFrame, keys: Sequence[str],
                     risk_free: float = RISK_FREE, periods: int = TRADING_DAYS,
                     extra: Sequence = ()) -> DataFrame:
    """One summary row per series, from one grouped aggregate.

    ``total_trades`` counts winning plus losing *days* (not position
    changes); the ratio is +Infinity without losing days; Sharpe uses the
    gross returns over a daily risk-free rate and is NULL when they do not
    vary; drawdown and win/loss ignore costs.
    """
    daily_rf = (1.0 + risk_free) ** (1.0 / periods) - 1.0
    sr = F.col("strategy_returns")
    x = sr - F.lit(daily_rf)
    agg = ledger.groupBy(*keys).agg(
        F.count_if(sr > 0).alias("winning_trades"),
        F.count_if(sr < 0).alias("losing_trades"),
        F.avg(x).alias("_mean_x"),
        F.when(F.min(sr) < F.max(sr), F.stddev_samp(x)).alias("_sd_x"),
        F.min(F.struct("drawdown", "date")).alias("_trough"),
        F.max_by(F.struct("accum_strategy_returns", "accum_strategy_returns_tc",
                          "accum_buy_and_hold"), F.col("date")).alias("_last"),
        F.count(F.lit(1)).alias("days"),
        *extra,
    )
    win, lose = F.col("winning_trades"), F.col("losing_trades")
    total = win + lose
    final_tc = F.col("_last.accum_strategy_returns_tc") - F.lit(1.0)
    buy_hold = F.col("_last.accum_buy_and_hold") - F.lit(1.0)
    sharpe = F.lit(math.sqrt(periods)) * F.try_divide(
        F.col("_mean_x"), F.when(F.col("_sd_x") != 0, F.col("_sd_x")))
    out = agg.withColumns({
        "total_trades": total,
        "win_loss_ratio": F.when(lose > 0, win / lose).otherwise(F.lit(float("inf"))),
        "win_rate": F.when(total > 0, win / total).otherwise(F.lit(0.0)),
        "sharpe_ratio": sharpe,
        "max_drawdown": F.col("_trough.drawdown"),
        "trough_date": F.col("_trough.date"),
        "final_return": F.col("_last.accum_strategy_returns") - F.lit(1.0),
        "final_return_tc": final_tc,
        "buy_hold_return": buy_hold,
        "outperformance": final_tc - buy_hold,
    })
    return out.drop("_mean_x", "_sd_x", "_trough", "_last")


def rolling_sharpe(ledger: DataFrame, keys: Sequence[str], rows: int = 63,
                   risk_free: float = RISK_FREE, periods: int = TRADING_DAYS) -> DataFrame:
    """Annualised Sharpe ratio of gross strategy returns over each series'
    last ``rows`` rows (NULL until the window is full or when returns do not
    vary), to see when a strategy worked."""
    daily_rf = (1.0 + risk_free) ** (1.0 / periods) - 1.0
    frame = series_window(keys).rowsBetween(-(rows - 1), 0)
    x = F.col("strategy_returns") - F.lit(daily_rf)
    staged = ledger.withColumns({"_n": F.count(x).over(frame), "_m": F.avg(x).over(frame),
                                 "_s": F.when(F.min(x).over(frame) < F.max(x).over(frame),
                                              F.stddev_samp(x).over(frame))})
    value = F.when((F.col("_n") == rows) & (F.col("_s") != 0),
                   F.lit(math.sqrt(periods)) * F.col("_m") / F.col("_s"))
    return staged.withColumn("rolling_sharpe", value).drop("_n", "_m", "_s")


def portfolio_days(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Daily growth of equal money in every symbol of a ledger that has a row that
    day, per ``keys`` and date: gross, net of costs, and by holding."""
    return ledger.groupBy(*keys, "date").agg(
        F.avg(F.exp("strategy_returns")).alias("growth"),
        F.avg(F.exp("strategy_returns_tc")).alias("growth_tc"),
        F.avg(F.exp("returns")).alias("growth_held"))


def portfolio_equity(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Running product of a portfolio's daily growth and its drawdown."""
    run = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    rows = days.withColumns({out: F.exp(F.sum(F.log(c)).over(run)) for out, c in (
        ("equity", "growth"), ("equity_tc", "growth_tc"), ("equity_held", "growth_held"))})
    return rows.withColumn("drawdown", F.col("equity") / F.max("equity").over(run) - 1)


def portfolio_metrics(equity: DataFrame, keys: Sequence[str], risk_free: float = RISK_FREE,
                      periods: int = TRADING_DAYS) -> DataFrame:
    """One row per portfolio, with the measures of a single series' backtest."""
    x = F.log("growth") - F.lit((1.0 + risk_free) ** (1.0 / periods) - 1.0)
    last = F.max_by(F.struct("equity", "equity_tc", "equity_held"), F.col("date"))
    spread = F.when(F.min("growth") < F.max("growth"), F.stddev_samp(x))
    return equity.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        last.alias("_last"), (math.sqrt(periods) * F.try_divide(F.avg(x), spread)).alias("sharpe_ratio"),
        F.min("drawdown").alias("max_drawdown")).select(
        *keys, "days", (F.col("_last.equity") - 1).alias("final_return"),
        (F.col("_last.equity_tc") - 1).alias("final_return_tc"),
        (F.col("_last.equity_held") - 1).alias("buy_hold_return"), "sharpe_ratio", "max_drawdown")
