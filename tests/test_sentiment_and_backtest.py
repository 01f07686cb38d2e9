"""Daily sentiment, panel alignment, overrides and backtests on small
hand-built tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentibar.operators import align, signals
from sentibar.operators.backtest import backtest_ledger, backtest_metrics
from sentibar.operators.quality import panel_quality_report
from sentibar.operators.sentiment import daily_sentiment

SCORED = "symbol string, article_id string, date date, comment_count bigint, " \
         "positive double, negative double, neutral double, label string"


def d(day):
    return dt.date(2024, 1, day)


def scored_rows(spark):
    # Made-up scored articles for the test.
    rows = [
        ("A", "1", d(4), 3, 0.8, 0.1, 0.1, "positive"),
        ("A", "2", d(4), 5, 0.1, 0.6, 0.3, "negative"),
        ("A", "3", d(5), None, 0.25, 0.25, 0.5, "neutral"),
        ("A", "4", d(6), 1, 0.0, 1.0, 0.0, "negative"),
        ("A", "5", d(9), 0, 0.5, 0.0, 0.5, "positive"),
    ]
    return spark.createDataFrame(rows, SCORED)


def test_daily_sentiment_worked_days(spark):
    out = {r["date"]: r for r in daily_sentiment(scored_rows(spark)).collect()}
    first = out[d(4)]
    assert (first.prob_positive, first.prob_negative, first.prob_neutral) == (0.45, 0.35, 0.2)
    assert first.total_comments == 8 and first.article_count == 2
    assert first.voted_label == "tie:negative,positive"
    assert first.majority_label == "positive"
    assert first.sentiment_score == 8.0
    assert first.sentiment_interpretation == "8.0% Positive, 92.0% Neutral"
    assert first.label_distribution == {"negative": 1, "positive": 1}
    assert out[d(5)].total_comments == 0 and out[d(5)].sentiment_interpretation == "100% Neutral"
    assert out[d(6)].sentiment_score == -100.0
    assert out[d(6)].sentiment_interpretation == "100% Negative"
    last = out[d(9)]
    assert (last.voted_label, last.majority_label, last.sentiment_score) == (
        "positive", "neutral", 25.0)
    assert last.sentiment_interpretation == "25.0% Positive, 75.0% Neutral"


def features_rows(spark, days):
    cols = "symbol string, date date, adj_close double, close double, high double, " \
           "low double, open double, volume bigint, label int, sma_20 double, sma_50 double, " \
           "ema_20 double, volatility_20 double, rsi double, momentum_10 double"
    rows = [("A", d(x), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
            for x in days]
    return spark.createDataFrame(rows, cols)


def test_panel_clips_and_flags_news_days(spark):
    features = features_rows(spark, [3, 4, 5, 8, 9])
    daily = daily_sentiment(scored_rows(spark))
    panel = {r["date"]: r for r in align.sentiment_panel(features, daily).collect()}
    assert sorted(panel) == [d(4), d(5), d(8), d(9)]
    assert panel[d(8)].day_type == "No News Day" and panel[d(8)].sentiment_score == 0.0
    assert panel[d(8)].prob_positive is None and panel[d(8)].existing_news is False
    assert panel[d(4)].existing_news and panel[d(4)].day_type == "News Day"
    report = {r["check_name"]: r["violations"]
              for r in panel_quality_report(align.sentiment_panel(features, daily)).collect()}
    assert len(report) == 9 and set(report.values()) == {0}


def test_disjoint_ranges_keep_nothing(spark):
    features = features_rows(spark, [20, 21, 22])
    daily = daily_sentiment(scored_rows(spark))
    assert align.sentiment_panel(features, daily).count() == 0
    bounds = align.date_bounds(features, daily).collect()[0]
    assert bounds.clip_lower is None and bounds.price_first == d(20)


def test_quality_report_counts_planted_faults(spark):
    features = features_rows(spark, [4, 5, 8, 9])
    panel = align.sentiment_panel(features, daily_sentiment(scored_rows(spark)))
    bad = (panel.withColumn("sentiment_score", F.when(F.col("date") == d(4), F.lit(150.0))
                            .when(F.col("date") == d(8), F.lit(3.0))
                            .otherwise(F.col("sentiment_score")))
           .withColumn("day_type", F.when(F.col("date") == d(5), F.lit("Holiday"))
                       .otherwise(F.col("day_type")))
           .withColumn("prob_neutral", F.when(F.col("date") == d(9), F.lit(0.9))
                       .otherwise(F.col("prob_neutral")))
           .withColumn("article_count", F.when(F.col("date") == d(5), F.lit(-1))
                       .otherwise(F.col("article_count")).cast("bigint"))
           .withColumn("label_distribution", F.when(F.col("date") == d(4), F.lit("{oops"))
                       .otherwise(F.to_json("label_distribution")))
           .drop("voted_label"))
    report = {r["check_name"]: r["violations"] for r in panel_quality_report(bad).collect()}
    assert report["columns_exist"] == 1
    assert report["score_range"] == 1
    assert report["day_type_values"] == 1
    assert report["article_count_non_negative"] == 1
    assert report["probabilities_sum_to_one"] == 1
    assert report["distribution_format"] == 1
    assert report["no_news_score_zero"] == 1
    assert report["date_not_null"] == 0 and report["existing_news_boolean"] == 0


def test_override_worked_example(spark):
    rows = [("A", "m", d(i + 1), p, 100.0) for i, p in enumerate([1, 1, 0, -1, 1])]
    series = spark.createDataFrame(rows, "symbol string, model string, date date, "
                                         "predicted_signal int, close double")
    scores = spark.createDataFrame(
        [("A", d(i + 1), s) for i, s in enumerate([-10.1, -10.0, 0.0, 10.0, 10.1])],
        "symbol string, date date, sentiment_score double")
    out = signals.sentiment_override(series, scores).orderBy("date").collect()
    assert [r.adjusted_signal for r in out] == [-1, 1, 0, -1, 1]
    assert sum(r.changed for r in out) == 1


def backtest_example(spark):
    # Made-up closes and signals for the test.
    closes = [100, 110, 99, 99, 108.9]
    sig = [1, 1, -1, -1, 0]
    rows = [("A", "m", d(i + 1), float(c), s) for i, (c, s) in enumerate(zip(closes, sig))]
    return spark.createDataFrame(rows, "symbol string, model string, date date, close double, "
                                       "predicted_signal int")


def test_backtest_worked_example(spark):
    ledger = backtest_ledger(backtest_example(spark), ["symbol", "model"])
    rows = ledger.orderBy("date").collect()
    assert [r.trades for r in rows] == [1, 0, 1, 0, 1]
    assert [r.accum_strategy_returns for r in rows] == pytest.approx([1.1, 0.99, 0.99, 0.9, 0.9])
    assert [r.drawdown for r in rows] == pytest.approx([0, -0.1, -0.1, -0.181818, -0.181818],
                                                       abs=1e-6)
    m = backtest_metrics(ledger, ["symbol", "model"]).collect()[0]
    assert (m.winning_trades, m.losing_trades, m.total_trades) == (1, 2, 3)
    assert m.win_loss_ratio == 0.5 and m.win_rate == pytest.approx(1 / 3)
    assert m.sharpe_ratio == pytest.approx(-4.083018, abs=1e-6)
    assert m.max_drawdown == pytest.approx(-0.181818, abs=1e-6)
    assert m.final_return == pytest.approx(-0.1)
    assert m.final_return_tc == pytest.approx(-0.102696, abs=1e-6)
    assert m.buy_hold_return == pytest.approx(0.089)
    assert m.outperformance == pytest.approx(-0.191696, abs=1e-6)
    assert m.trough_date == d(4)


def test_backtest_null_signals_and_no_losses(spark):
    rows = [("A", "m", d(1), 10.0, None), ("A", "m", d(2), 11.0, None),
            ("A", "m", d(3), 12.0, 1), ("A", "m", d(4), 13.0, None)]
    df = spark.createDataFrame(rows, "symbol string, model string, date date, close double, "
                                     "predicted_signal int")
    ledger = backtest_ledger(df, ["symbol", "model"]).orderBy("date").collect()
    assert [r.trades for r in ledger] == [1, 0, 1, 1]
    assert ledger[0].strategy_returns == 0.0
    m = backtest_metrics(backtest_ledger(df, ["symbol", "model"]), ["symbol", "model"]).first()
    assert m.win_loss_ratio == float("inf") and m.losing_trades == 0


def test_thresholds_beyond_scores_reproduce_base(spark):
    series = backtest_example(spark)
    scores = spark.createDataFrame([("A", d(2), -35.0), ("A", d(3), 20.0)],
                                   "symbol string, date date, sentiment_score double")
    grid = spark.createDataFrame([("base", None, None), ("pm100", -100.0, 100.0),
                                  ("pm10", -10.0, 10.0)],
                                 "strategy string, lower double, upper double")
    out = {r.strategy: r for r in signals.threshold_sweep(series, scores, grid).collect()}
    assert out["pm100"].final_return_tc == out["base"].final_return_tc
    assert out["pm100"].changed == 0 and out["pm10"].changed == 2
    best = signals.best_strategy_per_symbol(signals.threshold_sweep(series, scores, grid)).first()
    assert best.improvement >= 0


def test_ledger_properties_on_the_odd_tables(spark, odd):
    from sentibar.plans import strategy as jobs
    ledger = jobs.ledger(spark, odd)
    bad = ledger.where((F.col("accum_strategy_returns_tc") > F.col("accum_strategy_returns")
                        * (1 + 1e-12)) | (F.col("drawdown") > 1e-12)).count()
    assert bad == 0
    sweep = jobs.sweep(spark, odd)
    base = sweep.where("strategy = 'base'").select("symbol", "model", "final_return_tc")
    wide = sweep.where("strategy = 'pm100'").select("symbol", "model",
                                                    F.col("final_return_tc").alias("w"))
    pairs = base.join(wide, ["symbol", "model"]).collect()
    assert pairs and all(r.final_return_tc == r.w for r in pairs)


def test_rollups_do_not_depend_on_order_or_partitioning(spark, odd):
    from sentibar.operators import news as news_ops
    from sentibar.operators.sentiment import headline_probabilities, scored_news
    from sentibar.sources import landed

    def daily(pages, feed, scores):
        arts = news_ops.current_articles(news_ops.news_deliveries(pages, feed))
        return daily_sentiment(scored_news(arts, headline_probabilities(scores)))

    pages = landed.read_news_pages(spark, odd)
    feed = landed.read_news_feed(spark, odd)
    scores = landed.read_article_scores(spark, odd)
    one = sorted(map(tuple, daily(pages, feed, scores).collect()), key=str)
    other = sorted(map(tuple, daily(pages.repartition(7), feed.orderBy(F.rand(3)).repartition(5),
                                    scores.repartition(3)).collect()), key=str)
    assert one == other
