"""Barrier labels over long horizons, against the definition."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentibar.operators.features import price_series
from sentibar.operators.labels import fixed_barrier_labels, triple_barrier_labels


def defined(ret, upper, lower, t):
    """Labels by adding up returns from every row on."""
    out = []
    for i in range(len(ret)):
        window = ret[i:i + t]
        if i > len(ret) - t - 2 or None in window or upper[i] is None:
            out.append(None)
            continue
        total, sums = 0.0, []
        for r in window:
            total += r
            sums.append(total)
        out.append(1 if max(sums) >= upper[i] else -1 if min(sums) <= lower[i] else 0)
    return out


@pytest.mark.parametrize("t", [1, 10, 252])
def test_any_horizon_equals_the_definition(spark, t):
    rng = np.random.default_rng(t)
    rows, wanted = [], {}
    for symbol, n in (("A", 700), ("B", 300), ("C", t), ("D", t + 2)):
        ret = [float(r) for r in rng.normal(scale=0.01, size=n)]
        vol = [float(v) for v in rng.uniform(0, 0.01 * t ** 0.5, n)]
        for i in rng.integers(0, n, n // 200):
            ret[i] = None
        vol[n // 2] = None
        ret[n // 3:n // 2] = [0.0] * (n // 2 - n // 3)  # a halt
        days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(n)]
        rows += zip([symbol] * n, days, ret, vol)
        barrier = [None if v is None else 1.5 * v for v in vol]
        labels = defined(ret, barrier, [None if b is None else -b for b in barrier], t)
        fixed = defined(ret, [0.15] * n, [-0.05] * n, t)
        wanted |= {(symbol, day): pair for day, *pair in zip(days, labels, fixed)}
    df = spark.createDataFrame(rows, "symbol string, date date, ret double, vol double").repartition(4)
    both = fixed_barrier_labels(triple_barrier_labels(df, t=t, devs=1.5), t=t, out="fixed")
    assert {(r.symbol, r.date): [r.label, r.fixed] for r in both.collect()} == wanted
    assert {label for label, _ in wanted.values()} == {None, -1, 0, 1}


def test_the_plan_does_not_grow_with_the_horizon(spark):
    df = spark.createDataFrame([], "symbol string, date date, ret double, vol double")
    plans = [triple_barrier_labels(df, t=t)._jdf.queryExecution().optimizedPlan().toString() for t in (10, 252)]
    assert len(plans[0].splitlines()) == len(plans[1].splitlines())
    assert abs(len(plans[0]) - len(plans[1])) < 20


def test_symbols_stay_dealt_however_few_bytes_their_bars_hold(spark):
    days = spark.range(60).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("date"))
    symbols = spark.range(40).select(F.concat(F.lit("S"), "id").alias("symbol"))
    bars = symbols.crossJoin(days).withColumn("close", F.lit(1.0) + F.dayofmonth("date"))
    # Merged by size, all windows of these symbols would run in one task.
    assert price_series(bars).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
