"""Small worked examples of the jobs that question a backtest, and of missing bars.
All prices, signals and news below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from sentibar.operators import comparison, gaps, hindsight, replay, signals

GRID = "strategy string, lower double, upper double"
SERIES = "symbol string, model string, date date, close double, predicted_signal int"


def march(day: int) -> dt.date:
    return dt.date(2024, 3, day)


def test_missing_days_end_only_with_a_bar_on_a_market_day(spark):
    thursday, friday, saturday, monday, tuesday = map(march, (7, 8, 9, 11, 12))
    bars = [(s, d) for s in "BCD" for d in (thursday, friday, monday, tuesday)]
    bars += [("A", thursday), ("A", saturday), ("A", tuesday)]  # Saturday is no market day
    bars += [("E", saturday), ("E", tuesday), ("F", friday)]    # begins on a day without a market
    clean = spark.createDataFrame(bars, "symbol string, date date")
    got = {tuple(r) for r in gaps.missing_bars(clean).collect()}
    assert got == {("A", friday, monday, 2), ("E", monday, monday, 1)}
    assert gaps.missing_bars(clean.limit(0)).count() == 0


def test_luck_share_of_worked_examples(spark):
    prices = np.exp(np.cumsum([0.0, 0.1, -0.1]))
    rows = [("A", m, march(i + 1), float(p), s) for m, signal in
            {"timed": (1, 0, 0), "held": (1, 1, 1), "missing": (None, None, None)}.items()
            for i, (p, s) in enumerate(zip(prices, signal))]
    daily = spark.createDataFrame([], "symbol string, date date, sentiment_score double")
    ledger = signals.sweep_ledger(spark.createDataFrame(rows, SERIES), daily,
                                  spark.createDataFrame([("base", None, None)], GRID))
    got = {r.model: r for r in hindsight.luck_test(ledger).collect()}
    assert (got["timed"].days, got["timed"].log_return) == (3, pytest.approx(0.1))
    assert got["timed"].shifted_return == pytest.approx(0) and got["timed"].luck_share == pytest.approx(1 / 3)
    assert got["held"].luck_share == got["missing"].luck_share == 1
    assert got["missing"].log_return == 0


def test_shifts_equal_a_loop_over_them():
    random.seed(3)
    for n in (2, 3, 17, 250):
        s = np.array([random.choice((-1.0, 0.0, 1.0)) for _ in range(n)])
        r = np.array([random.gauss(0, 0.02) for _ in range(n)])
        wanted = [sum(r[i] * s[(i + k) % n] for i in range(n)) for k in range(n)]
        assert np.allclose(hindsight.shifted_totals(s, r), wanted, atol=1e-12)


def test_choice_of_a_month_ignores_what_follows(spark):
    """Buying on good news earned in January, so February is traded that way."""
    days = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
    daily = spark.createDataFrame([("A", d, 50.0) for d in days],
                                  "symbol string, date date, sentiment_score double")
    grid = spark.createDataFrame([("base", None, None), ("up", None, 10.0), ("also", None, 20.0)], GRID)

    def choice(*prices):
        series = spark.createDataFrame([("A", "m", d, p, 0) for d, p in zip(days, prices)], SERIES)
        rows = hindsight.walk_forward_choice(signals.sweep_ledger(series, daily, grid)).collect()
        return {r.month.month: r for r in rows}

    got = choice(100.0, 110.0, 110.0, 121.0)
    assert [got[m].strategy for m in (1, 2)] == ["base", "also"]  # equal sums: the first name
    assert got[1].net_equity == got[1].base_equity == pytest.approx(np.exp(-0.001))
    assert got[2].net_equity == pytest.approx(1.1 * np.exp(-0.002))
    assert [r.strategy for r in choice(100.0, 110.0, 110.0, 1.0).values()].count("also") == 1


def test_equal_scores_share_a_group_and_steady_returns_have_no_t_value(spark):
    closes = [(f"S{i}", march(d), 100.0 * (1 + i / 100) ** d) for i in range(5) for d in (4, 5, 6)]
    closes += [("X", march(4), None), ("X", march(5), 5.0)]
    clean = spark.createDataFrame(closes, "symbol string, date date, close double")
    scores = spark.createDataFrame(
        [(f"S{i}", march(d), float(i)) for i in range(5) for d in (4, 5)] + [("X", march(4), 4.0)],
        "symbol string, date date, sentiment_score double")
    got = {r.sentiment_group: r for r in comparison.sentiment_sorted_returns(clean, scores).collect()}
    assert set(got) == {"1", "2", "3", "4", "5", "5-1"}
    assert got["5-1"].days == 2 and got["5-1"].mean_return == pytest.approx(0.04)
    level = scores.selectExpr("symbol", "date", "0D as sentiment_score")
    assert [r.sentiment_group for r in comparison.sentiment_sorted_returns(clean, level).collect()] == ["3"]


def test_late_records_are_not_known(spark):
    def at(day, hour, minute=0):  # New York is five hours behind UTC on these days
        return dt.datetime(2024, 3, day, hour + 5, minute)

    records = [("A", "m", march(5), 1, at(5, 16), 1), ("A", "m", march(5), 2, at(5, 16, 1), -1),
               ("A", "m", march(6), 3, at(6, 17), 1)]
    issued = spark.createDataFrame(records, "symbol string, model string, date date, signal_id long, "
                                            "issued_at timestamp, predicted_signal int")
    got = {r.date.day: (r.predicted_signal, r.known_prediction)
           for r in replay.signals_with_known(issued).collect()}
    assert got == {5: (-1, 1), 6: (1, None)}

    versions = [("feed", 1, "moved", "2024-03-05", at(5, 9)), ("feed", 2, "moved", "2024-03-04", at(5, 10)),
                ("feed", 3, "kept", "2024-03-05", at(5, 9)), ("feed", 4, "kept", "2024-03-04", at(5, 18)),
                ("feed", 5, "late", "2024-03-05", at(5, 16, 1)), ("page", 6, "undated", None, at(5, 9))]
    deliveries = spark.createDataFrame(
        [("A", 1, *v) for v in versions], "symbol string, position int, source string, record_id long, "
                                          "article_id string, publish_text string, delivered_at timestamp")
    assert [tuple(r) for r in replay.known_articles(deliveries).collect()] == [("A", "kept", march(5))]
