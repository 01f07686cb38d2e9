"""Per-symbol series operators: worked cases and pandas cross-checks."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sentibar.operators import series
from sentibar.operators.ewm import block_rows, ema, ewm_volatility
from sentibar.operators.features import price_features
from sentibar.operators.labels import fixed_barrier_labels, triple_barrier_labels

D0 = dt.date(2024, 1, 1)


def frame(spark, values, col="close", symbol="A"):
    """A made-up one-symbol daily series for the test."""
    rows = [(symbol, D0 + dt.timedelta(days=i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"symbol string, date date, {col} double")


def column(df, name):
    return [r[name] for r in df.orderBy("symbol", "date").collect()]


def with_returns(df):
    return series.pct_change(series.forward_fill(df))


def test_fixed_barrier_example(spark):
    closes = [100, 100, 90, 117, 117, 105.3, 105.3, 105.3, 105.3, 105.3, 105.3]
    out = fixed_barrier_labels(with_returns(frame(spark, closes)), t=3, upper=0.15, lower=-0.05)
    assert column(out, "label") == [None, 1, 1, 1, -1, -1, 0, None, None, None, None]


def test_flat_series_labels_up(spark):
    out = fixed_barrier_labels(with_returns(frame(spark, [5.0] * 8)), t=3, upper=0.0,
                               lower=-0.05)
    assert column(out, "label")[1:4] == [1, 1, 1]


def test_ewm_volatility_example(spark):
    df = frame(spark, [None, 0.1, -0.1, 0.0, 0.1], col="ret")
    vol = column(ewm_volatility(df, span=3), "vol")
    assert vol[:2] == [None, None]
    assert vol[2:] == pytest.approx([0.141421, 0.084515, 0.091026], abs=1e-6)


def test_ema_example(spark):
    out = ema(frame(spark, [10, 12, 11, 15], col="close_filled"), span=3)
    assert column(out, "ema_20") == pytest.approx([10, 11, 11, 13])


def test_ema_null_before_first_value(spark):
    out = ema(frame(spark, [None, None, 4.0, 6.0], col="close_filled"), span=3)
    assert column(out, "ema_20")[:2] == [None, None]
    assert column(out, "ema_20")[2:] == pytest.approx([4.0, 5.0])


@pytest.mark.parametrize("span", [3, 20])
def test_exponential_windows_match_pandas_over_several_blocks(spark, span):
    rng = np.random.default_rng(7)
    n = 3 * block_rows(1 - 2 / (span + 1)) + 17
    closes = 100 * np.exp(np.cumsum(rng.normal(0, 0.02, n)))
    closes[[5, 6, n // 2, n // 2 + 1, n // 2 + 2]] = np.nan
    values = [None if math.isnan(c) else float(c) for c in closes]
    df = series.pct_change(series.forward_fill(frame(spark, values)))
    got = ewm_volatility(ema(df, "close_filled", span=span), "ret", span=span).orderBy(
        "date").toPandas()
    filled = pd.Series(closes).ffill()
    expected_vol = filled.pct_change(fill_method=None).ewm(span=span).std()
    expected_ema = filled.ewm(span=span, adjust=False).mean()
    np.testing.assert_allclose(got["vol"].astype(float), expected_vol, rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(got["ema_20"].astype(float), expected_ema, rtol=1e-12)


def test_rolling_indicators_match_pandas(spark):
    rng = np.random.default_rng(3)
    closes = list(50 + np.cumsum(rng.normal(0, 1, 120)))
    closes[30] = None
    df = series.momentum(series.rolling_volatility(series.moving_averages(
        frame(spark, closes))))
    got = df.orderBy("date").toPandas()
    s = pd.Series(closes, dtype=float)
    np.testing.assert_allclose(got["sma_20"].astype(float), s.rolling(20).mean(), rtol=1e-12)
    np.testing.assert_allclose(got["sma_50"].astype(float), s.rolling(50).mean(), rtol=1e-12)
    np.testing.assert_allclose(got["volatility_20"].astype(float), s.rolling(20).std(),
                               rtol=1e-9)
    np.testing.assert_allclose(got["momentum_10"].astype(float), s.diff(10), rtol=1e-12)


def test_strength_index_edges(spark):
    flat = series.strength_index(with_returns(frame(spark, [3.0] * 20)))
    assert column(flat, "rsi")[-1] is None
    rising = series.strength_index(with_returns(frame(spark, [2.0 ** i for i in range(20)])))
    assert column(rising, "rsi")[-1] == 100.0


def test_pct_change_zero_and_missing_closes(spark):
    df = with_returns(frame(spark, [10.0, 0.0, 5.0, None, 10.0]))
    assert column(df, "ret") == [None, -1.0, None, 0.0, 1.0]


def bars_from(df):
    df = df.withColumns({c: df["close"] for c in ["adj_close", "high", "low", "open"]})
    return df.withColumn("volume", df["close"].cast("bigint"))


def test_symbols_are_independent_and_order_free(spark):
    a = [100 + i + (i % 3) for i in range(80)]
    b = [50 - 0.1 * i + (i % 4) for i in range(70)]
    both = frame(spark, a, symbol="A").unionByName(frame(spark, b, symbol="B"))
    shuffled = both.orderBy("close").repartition(5)
    together = price_features(bars_from(both)).orderBy("symbol", "date").collect()
    assert together == price_features(bars_from(shuffled)).orderBy("symbol", "date").collect()
    alone = price_features(bars_from(frame(spark, a, symbol="A"))).orderBy("date").collect()
    assert [r for r in together if r["symbol"] == "A"] == alone


def test_clean_series_keeps_n_minus_60_rows(spark):
    n = 200
    closes = [100 * (1.01 ** (i % 7)) * (0.99 ** (i % 5)) for i in range(n)]
    assert price_features(bars_from(frame(spark, closes))).count() == n - 60


def test_one_row_symbol_gives_no_features(spark):
    assert price_features(bars_from(frame(spark, [10.0], symbol="Z"))).count() == 0


def test_triple_barrier_rejects_bad_lookahead(spark):
    df = frame(spark, [1.0, 2.0], col="ret").withColumn("vol", F.lit(1.0))
    with pytest.raises(ValueError):
        triple_barrier_labels(df, t=0)
