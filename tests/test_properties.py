"""Property checks of the exponential windows on random gappy series."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sentibar.operators.ewm import ema, ewm_volatility

D0 = dt.date(2020, 1, 1)

values = st.lists(st.one_of(st.none(), st.floats(-0.2, 0.2, allow_nan=False)),
                  min_size=1, max_size=60)


def direct_vol(ret, span):
    b = 1 - 2 / (span + 1)
    out = []
    for i in range(len(ret)):
        idx = [j for j in range(i + 1) if ret[j] is not None]
        if len(idx) < 2:
            out.append(None)
            continue
        w = [b ** (i - j) for j in idx]
        big_w, q = sum(w), sum(x * x for x in w)
        mean = sum(wj * ret[j] for wj, j in zip(w, idx)) / big_w
        sq = sum(wj * ret[j] ** 2 for wj, j in zip(w, idx)) / big_w
        var = (sq - mean ** 2) * big_w ** 2 / (big_w ** 2 - q)
        out.append(math.sqrt(max(var, 0.0)))
    return out


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values, st.sampled_from([2, 3, 20]))
def test_volatility_equals_direct_weighted_sums(spark, ret, span):
    # Made-up returns for the test, with gaps.
    df = spark.createDataFrame([("A", D0 + dt.timedelta(days=i), r) for i, r in enumerate(ret)],
                               "symbol string, date date, ret double")
    got = [r.vol for r in ewm_volatility(df, span=span).orderBy("date").collect()]
    for g, e in zip(got, direct_vol(ret, span)):
        assert (g is None) == (e is None)
        if e is not None:
            assert math.isclose(g, e, rel_tol=1e-7, abs_tol=1e-10)


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(1, 500, allow_nan=False), min_size=1, max_size=60),
       st.integers(0, 5), st.sampled_from([3, 20]))
def test_ema_equals_the_recursion(spark, closes, lead_gap, span):
    # Made-up closes for the test, after a leading gap.
    series = [None] * lead_gap + closes
    df = spark.createDataFrame(
        [("A", D0 + dt.timedelta(days=i), c) for i, c in enumerate(series)],
        "symbol string, date date, close_filled double")
    got = [r.ema_20 for r in ema(df, span=span).orderBy("date").collect()]
    a, prev = 2 / (span + 1), None
    for g, x in zip(got, series):
        if x is None:
            assert g is None
            continue
        prev = x if prev is None else a * x + (1 - a) * prev
        assert math.isclose(g, prev, rel_tol=1e-9)


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(-0.1, 0.1, allow_nan=False)),
                min_size=1, max_size=40),
       st.integers(1, 6))
def test_fixed_barrier_labels_equal_the_definition(spark, ret, t):
    from sentibar.operators.labels import fixed_barrier_labels

    # Made-up returns for the test, with gaps.
    upper, lower = 0.05, -0.03
    df = spark.createDataFrame([("A", D0 + dt.timedelta(days=i), r) for i, r in enumerate(ret)],
                               "symbol string, date date, ret double")
    got = [r.label for r in fixed_barrier_labels(df, t=t, upper=upper, lower=lower)
           .orderBy("date").collect()]
    n = len(ret)
    for i, g in enumerate(got):
        window = ret[i:i + t]
        if i > n - t - 2 or any(x is None for x in window):
            assert g is None
            continue
        sums, s = [], 0.0
        for x in window:
            s += x
            sums.append(s)
        near = any(abs(v - b) <= 1e-9 for v in sums for b in (upper, lower))
        if near:
            continue
        expected = 1 if any(v >= upper for v in sums) else (-1 if any(v <= lower for v in sums)
                                                            else 0)
        assert g == expected
