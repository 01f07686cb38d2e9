"""Series far longer than a block, large grids, flat returns and split tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from sentibar.operators import backtest as bt
from sentibar.operators import ewm
from sentibar.operators import signals as sig
from sentibar.plans import prices, strategy
from sentibar.streaming import jobs

DAY = dt.date(2020, 1, 1)


def test_volatility_keeps_returns_from_long_ago(spark):
    returns = [None, 0.05, -0.04] + [0.0] * 900
    rows = [("A", DAY + dt.timedelta(i), r) for i, r in enumerate(returns)]
    df = spark.createDataFrame(rows, "symbol string, date date, ret double")
    got = [r.vol for r in ewm.ewm_volatility(df).orderBy("date").collect()]
    b = 1 - 2 / 21
    for i in (500, 750, 902):
        weights = [(b ** (i - j), r) for j, r in enumerate(returns[:i + 1]) if r is not None]
        w, q = sum(x for x, _ in weights), sum(x * x for x, _ in weights)
        a, s = sum(x * r for x, r in weights), sum(x * r * r for x, r in weights)
        assert got[i] > 0 and math.isclose(got[i], math.sqrt((w * s - a * a) / (w * w - q)), rel_tol=1e-6)


def test_grid_of_any_length(spark):
    rows = [("A", "m", DAY + dt.timedelta(i), 1, 10.0 + i) for i in range(3)]
    series = spark.createDataFrame(rows, "symbol string, model string, date date, "
                                         "predicted_signal int, close double")
    daily = spark.createDataFrame([], "symbol string, date date, sentiment_score double")
    grid = spark.range(1500).select(F.col("id").cast("string").alias("strategy"),
                                    F.lit(-1.0).alias("lower"), F.lit(1.0).alias("upper"))
    assert sig.threshold_sweep(series, daily, grid).count() == 1500


def test_flat_series_in_several_tasks_has_no_sharpe_ratio(spark):
    rows = [("A", 0.0, DAY + dt.timedelta(i), 0.0, 1.0, 1.0, 1.0) for i in range(74)]
    ledger = spark.createDataFrame(rows, "symbol string, strategy_returns double, date date, drawdown double,"
                                         "accum_strategy_returns double, accum_strategy_returns_tc double,"
                                         "accum_buy_and_hold double")
    assert bt.backtest_metrics(ledger.repartition(2), ["symbol"]).first().sharpe_ratio is None


def test_streams_read_tables_of_several_files(spark, odd, scratch):
    for name in ("bars", "news_feed"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    want = sorted(prices.ingest_bars(spark, odd).select("symbol", "date").collect())
    assert sorted(jobs.stream_bars_upsert(spark, scratch).select("symbol", "date").collect()) == want
    assert sorted(jobs.stream_bars_upsert(spark, odd).select("symbol", "date").collect()) == want


def test_event_study_example(spark):
    closes = [100.0, 110.0, 99.0, 99.0, 99.0, 121.0]
    clean = spark.createDataFrame([("A", DAY + dt.timedelta(i), c) for i, c in enumerate(closes)],
                                  "symbol string, date date, close double")
    daily = spark.createDataFrame([("A", DAY, 12.0)], "symbol string, date date, sentiment_score double")
    grid = spark.createDataFrame([("a", None, 10.0), ("b", -10.0, 10.0)],
                                 "strategy string, lower double, upper double")
    (row,) = sig.override_event_study(clean, daily, grid).collect()
    assert (row.side, row.threshold, row.events) == ("upper", 10.0, 1)
    assert abs(row.next_day_return - 0.0953102) < 1e-7 and abs(row.five_day_return - 0.1906204) < 1e-7


def test_portfolio_of_one_symbol_equals_its_backtest(spark, small):
    got = strategy.portfolio_backtest(spark, small)
    assert got.count() == got.select("model", "strategy").distinct().count() > 0
    ledger = strategy.ledger(spark, small)
    one = ledger.where(F.col("symbol") == ledger.agg(F.min("symbol")).first()[0])
    want = {r.model: r for r in bt.backtest_metrics(one, ["symbol", "model"]).collect()}
    days = bt.portfolio_equity(bt.portfolio_days(one, ["model"]), ["model"])
    for r in bt.portfolio_metrics(days, ["model"]).collect():
        for c in ("final_return", "final_return_tc", "buy_hold_return", "max_drawdown"):
            assert math.isclose(r[c], want[r.model][c], rel_tol=1e-9, abs_tol=1e-12), c
