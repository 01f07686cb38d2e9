"""Jobs without a SQL statement checked against direct pandas versions that
follow the definitions row by row, on the odd tables and a small scale."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from compare import duckdb_result
from sentibar.plans import panel, prices, prices_sql, strategy


def clean_frame(root: str) -> pd.DataFrame:
    df = duckdb_result(root, prices_sql.CLEAN_BARS_SQL)
    df["date"] = pd.to_datetime(df["date"]).dt.date
    return df.sort_values(["symbol", "date"]).reset_index(drop=True)


def ewm_vol(ret: list, span: int) -> list:
    """Direct weighted sums over all earlier rows, for every row."""
    b = 1 - 2 / (span + 1)
    out = []
    for i in range(len(ret)):
        idx = [j for j in range(i + 1) if ret[j] is not None and not math.isnan(ret[j])]
        if len(idx) < 2:
            out.append(None)
            continue
        w = np.array([b ** (i - j) for j in idx])
        r = np.array([ret[j] for j in idx])
        big_w, q = w.sum(), (w * w).sum()
        mean = (w * r).sum() / big_w
        var = ((w * r * r).sum() / big_w - mean ** 2) * big_w ** 2 / (big_w ** 2 - q)
        out.append(math.sqrt(max(var, 0.0)))
    return out


def barrier(ret: list, vol: list, t: int = 10, devs: float = 2.5):
    """Labels and, per row, whether a partial sum sits within 1e-9 of a barrier."""
    n = len(ret)
    labels, close_call = [], []
    for i in range(n):
        if i > n - t - 2:
            labels.append(None), close_call.append(False)
            continue
        window = ret[i:i + t]
        if vol[i] is None or any(x is None or math.isnan(x) for x in window):
            labels.append(None), close_call.append(False)
            continue
        sums = np.cumsum(window)
        u, lo = devs * vol[i], -devs * vol[i]
        near = any(abs(s - b) <= 1e-9 * max(abs(b), 1e-12) for s in sums for b in (u, lo))
        close_call.append(near)
        labels.append(1 if (sums >= u).any() else (-1 if (sums <= lo).any() else 0))
    return labels, close_call


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_volatility_labels_and_ema_follow_their_definitions(spark, request, folder):
    root = request.getfixturevalue(folder)
    clean = clean_frame(root)
    vol = prices.ewm_volatility(spark, root).toPandas()
    lab = prices.triple_barrier_labels(spark, root).toPandas()
    ema = prices.ema(spark, root).toPandas()
    got = (clean[["symbol", "date"]].merge(vol, on=["symbol", "date"])
           .merge(lab, on=["symbol", "date"]).merge(ema, on=["symbol", "date"]))
    got = got.sort_values(["symbol", "date"]).reset_index(drop=True)
    assert len(got) == len(clean)
    for sym, part in clean.groupby("symbol", sort=True):
        filled = part["close"].ffill()
        prev = filled.shift(1)
        ret = [None if (pd.isna(a) or pd.isna(p) or p == 0) else a / p - 1
               for a, p in zip(filled, prev)]
        expected_vol = ewm_vol(ret, 20)
        expected_lab, near = barrier(ret, expected_vol)
        mine = got[got["symbol"] == sym]
        for e, g in zip(expected_vol, mine["vol"]):
            if e is None:
                assert pd.isna(g)
            else:
                assert g == pytest.approx(e, rel=1e-7, abs=1e-12)
        for e, g, close in zip(expected_lab, mine["label"], near):
            if close:
                continue
            assert (e is None and pd.isna(g)) or e == g
        a = 2 / 21
        prev_ema = None
        for x, g in zip(filled, mine["ema_20"]):
            if pd.isna(x):
                assert pd.isna(g)
                continue
            prev_ema = x if prev_ema is None else a * x + (1 - a) * prev_ema
            assert g == pytest.approx(prev_ema, rel=1e-9)


def test_panel_follows_its_definition(spark, odd):
    feats = prices.price_features(spark, odd).toPandas()
    from sentibar.plans import news
    daily = news.daily_sentiment(spark, odd).toPandas()
    got = panel.panel(spark, odd).toPandas()
    rows = []
    for sym, f in feats.groupby("symbol"):
        d = daily[daily["symbol"] == sym]
        if d.empty:
            continue
        lo, hi = max(f["date"].min(), d["date"].min()), min(f["date"].max(), d["date"].max())
        if lo > hi:
            continue
        kept = f[(f["date"] >= lo) & (f["date"] <= hi)]
        news_days = set(d["date"])
        for _, r in kept.iterrows():
            rows.append((sym, r["date"], r["date"] in news_days))
    expected = sorted(rows)
    mine = sorted(zip(got["symbol"], got["date"], got["existing_news"]))
    assert mine == expected
    assert (got.loc[~got["existing_news"], "sentiment_score"] == 0).all()


def test_sweep_follows_a_direct_backtest(spark, odd):
    from sentibar.plans import inputs, news
    series = inputs.signal_series(spark, odd).toPandas()
    daily = news.daily_sentiment(spark, odd).toPandas()[["symbol", "date", "sentiment_score"]]
    grid = spark.read.parquet(f"{odd}/override_grid.parquet").toPandas()
    got = strategy.sweep(spark, odd).toPandas().set_index(["symbol", "model", "strategy"])
    merged = series.merge(daily, on=["symbol", "date"], how="left")
    merged["sentiment_score"] = merged["sentiment_score"].fillna(0.0)
    checked = 0
    for (sym, model), part in merged.groupby(["symbol", "model"]):
        part = part.sort_values("date")
        for g in grid.itertuples():
            adj = []
            for p, s in zip(part["predicted_signal"], part["sentiment_score"]):
                if g.lower is not None and not pd.isna(g.lower) and s < g.lower:
                    adj.append(-1)
                elif g.upper is not None and not pd.isna(g.upper) and s > g.upper:
                    adj.append(1)
                else:
                    adj.append(None if pd.isna(p) else int(p))
            close = part["close"].tolist()
            rets = []
            for i, c in enumerate(close):
                nxt = close[i + 1] if i + 1 < len(close) else None
                ok = c is not None and nxt is not None and not pd.isna(c) and not pd.isna(nxt)
                rets.append(math.log(nxt / c) if ok and c > 0 and nxt > 0 else 0.0)
            strat = [0.0 if a is None else a * r for a, r in zip(adj, rets)]
            trades = [1] + [0 if adj[i] == adj[i - 1] else 1 for i in range(1, len(adj))]
            net = math.exp(sum(s - t * 0.001 for s, t in zip(strat, trades))) - 1
            row = got.loc[(sym, model, g.strategy)]
            assert row["final_return_tc"] == pytest.approx(net, rel=1e-9, abs=1e-12)
            assert row["winning_trades"] == sum(s > 0 for s in strat)
            changed = sum(1 for a, p in zip(adj, part["predicted_signal"])
                          if not ((a is None and pd.isna(p)) or (not pd.isna(p) and a == p)))
            assert row["changed"] == changed
            checked += 1
    assert checked == len(got)


def test_sentiment_return_correlation_follows_its_definition(spark, odd):
    from sentibar.plans import news
    clean = clean_frame(odd)
    daily = news.daily_sentiment(spark, odd).toPandas()[["symbol", "date", "sentiment_score"]]
    got = strategy.sentiment_return_correlation(spark, odd).toPandas().set_index("symbol")
    for sym, part in clean.groupby("symbol"):
        close = part["close"].tolist()
        nxt = close[1:] + [None]
        rets = {d: (math.log(b / a) if a is not None and b is not None and not pd.isna(a)
                    and not pd.isna(b) and a > 0 and b > 0 else None)
                for d, a, b in zip(part["date"], close, nxt)}
        pairs = [(s, rets[d]) for d, s in zip(daily.loc[daily.symbol == sym, "date"],
                                               daily.loc[daily.symbol == sym, "sentiment_score"])
                 if d in rets and rets[d] is not None]
        if not pairs:
            assert sym not in got.index
            continue
        assert got.loc[sym, "news_days"] == len(pairs)
        x, y = np.array(pairs).T
        if len(pairs) > 1 and x.std() > 0 and y.std() > 0:
            assert got.loc[sym, "correlation"] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)


def test_strategy_turnover_matches_the_sweep(spark, odd):
    turnover = strategy.strategy_turnover(spark, odd).toPandas().set_index(
        ["symbol", "model", "strategy"])
    sweep = strategy.sweep(spark, odd).toPandas().set_index(["symbol", "model", "strategy"])
    assert set(turnover.index) == set(sweep.index)
    drag = sweep["final_return"] - sweep["final_return_tc"]
    np.testing.assert_allclose(turnover.loc[sweep.index, "cost_drag"], drag, rtol=1e-9, atol=1e-12)
    assert (turnover["position_changes"] >= 1).all()


def test_score_quantiles_are_within_the_rank_allowance(spark, medium):
    from sentibar.plans import news
    daily = news.daily_sentiment(spark, medium).toPandas()
    got = news.sentiment_score_quantiles(spark, medium).toPandas().set_index("symbol")
    for sym, part in daily.groupby("symbol"):
        scores = np.sort(part["sentiment_score"].to_numpy())
        days = len(scores)
        assert got.loc[sym, "days"] == days
        slack = max(1.0, 0.01 * days)
        for q, col in [(0.05, "q05"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")]:
            value = got.loc[sym, col]
            ranks = np.nonzero(scores == value)[0] + 1
            target = math.ceil(q * days)
            assert len(ranks) and np.min(np.abs(ranks - target)) <= slack, (sym, col)
