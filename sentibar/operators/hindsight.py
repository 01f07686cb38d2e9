"""How much of a strategy's return rests on luck or on knowing the outcome.

Both tests work on the ledger of a sweep, whose rows lie together by symbol and
model, and add no shuffle of daily rows to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentibar.operators.backtest import backtest_ledger
from sentibar.operators.signals import SERIES_KEYS, SWEEP_KEYS

#: Sums of returns closer than this are equal.
SAME = 1e-9


def walk_forward_choice(ledger: DataFrame) -> DataFrame:
    """Trade each month with the strategy that had earned most, after costs, before it.

    One row per symbol, model and month: the ``strategy`` and the equity at the month's
    end, of the series so traded and of ``base``.  Equal sums go to the first name, and
    a series' first month to ``base``.  Trades are counted on the signals themselves:
    a change of strategy costs nothing when the signal stays.
    """
    month = F.trunc("date", "month")
    number = F.year("date") * 12 + F.month("date")
    until = (Window.partitionBy(*SWEEP_KEYS).orderBy("number")
             .rangeBetween(Window.unboundedPreceding, -1))
    day = Window.partitionBy(*SERIES_KEYS, "date")
    rows = ledger.withColumns({"month": month, "number": number}).withColumn(
        "earned", F.sum("strategy_returns_tc").over(until))
    rows = rows.withColumns({
        "most": F.max("earned").over(day),
        "base_equity": F.max(F.when(F.col("strategy") == "base",
                                    F.col("accum_strategy_returns_tc"))).over(day)})
    best = F.min(F.when(F.col("earned") >= F.col("most") - SAME, F.col("strategy"))).over(day)
    traded = (rows.withColumn("chosen", F.coalesce(best, F.lit("base")))
              .where("strategy = chosen")
              .select(*SERIES_KEYS, "date", "month", "strategy", "close", "predicted_signal",
                      "base_equity"))
    last = F.max_by(F.struct("strategy", "accum_strategy_returns_tc", "base_equity"), F.col("date"))
    return (backtest_ledger(traded, SERIES_KEYS).groupBy(*SERIES_KEYS, "month")
            .agg(last.alias("last"))
            .select(*SERIES_KEYS, "month", "last.strategy",
                    F.col("last.accum_strategy_returns_tc").alias("net_equity"), "last.base_equity"))


def shifted_totals(signals: np.ndarray, returns: np.ndarray) -> np.ndarray:
    """Sum of signal times return for every shift of the signals against the returns;
    signals shifted past the end go on at the start."""
    spectrum = np.conj(np.fft.rfft(returns)) * np.fft.rfft(signals)
    return np.fft.irfft(spectrum, len(returns))


@F.pandas_udf(T.DoubleType())
def _luck_share(signals: pd.Series, returns: pd.Series) -> pd.Series:
    return pd.Series([float(np.mean(shifted_totals(s, r) >= np.dot(s, r) - SAME))
                      for s, r in zip(signals, returns)], dtype="float64")


def luck_test(ledger: DataFrame) -> DataFrame:
    """Compare each strategy's return with those of the same signals shifted in time.

    One row per symbol, model and strategy: ``log_return`` before costs, its mean over
    all shifts, and the share of shifts that earn at least as much (``luck_share``; the
    strategy itself is one of them).  A small share speaks for timing.  Missing signals
    earn nothing.  A series has one row per trading day, so it fits into one row here.
    """
    signal = F.coalesce("predicted_signal", F.lit(0)).cast("double")
    days = F.array_sort(F.collect_list(F.struct("date", signal.alias("signal"), "returns")))
    series = ledger.groupBy(*SWEEP_KEYS).agg(
        F.count(F.lit(1)).alias("days"), F.sum(signal * F.col("returns")).alias("log_return"),
        (F.sum(signal) * F.sum("returns") / F.count(F.lit(1))).alias("shifted_return"),
        days.alias("series"))
    return series.select(*SWEEP_KEYS, "days", "log_return", "shifted_return",
                         _luck_share("series.signal", "series.returns").alias("luck_share"))
