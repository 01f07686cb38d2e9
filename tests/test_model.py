"""Model steps: split, scaling on training rows only, a learnable planted
rule, importances and the end-to-end report."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentibar.operators.backtest import backtest_ledger, backtest_metrics
from sentibar.operators.features import INDICATORS, latest_complete_bars
from sentibar.schemas import MODEL_FEATURES


def planted(spark, symbols=("A", "B"), n=120, seed=5):
    """Rows whose label is the sign of the momentum input (a planted rule)."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in symbols:
        for i in range(n):
            x = rng.normal(size=len(MODEL_FEATURES))
            label = int(np.sign(x[11])) if abs(x[11]) > 0.3 else 0
            rows.append((s, dt.date(2023, 1, 1) + dt.timedelta(days=i), label,
                         [float(v) for v in x]))
    return spark.createDataFrame(rows, "symbol string, date date, label int, "
                                       "features array<double>")


FEW_TREES = {"trees": 5, "max_depth": 4}


def test_an_incomplete_last_bar_is_passed_over(spark):
    rows = [("A", dt.date(2024, 1, 1), 1.0), ("A", dt.date(2024, 1, 2), 2.0), ("A", dt.date(2024, 1, 3), None),
            ("B", dt.date(2024, 1, 1), None)]
    series = spark.createDataFrame(rows, "symbol string, date date, close double")
    others = [c for c in ("adj_close", "high", "low", "open", "volume", *INDICATORS)]
    series = series.withColumns({c: F.lit(1.0) for c in others}).withColumn("label", F.lit(None).cast("int"))
    assert [(r.symbol, r.date.day, r.close) for r in latest_complete_bars(series).collect()] == [("A", 2, 2.0)]
