"""Streaming, incremental and resumable jobs end in the same tables as their
batch equivalents, also after a stop and restart."""

from __future__ import annotations

import os
import re
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import mismatches
from sentibar.operators import news as news_ops
from sentibar.operators import sentiment as sent_ops
from sentibar.operators import signals as sig_ops
from sentibar.plans import inputs, news, panel, prices, refresh, strategy
from sentibar.plans.news_store import BLOCK, current_view, upsert_news
from sentibar.session import run_folder
from sentibar.sources import landed
from sentibar.streaming import jobs
from sentibar.streaming.changelog import ChangeLog


def land_in_parts(source: str, folder: str, parts: int, stem: str) -> list[str]:
    """Split one landed table into ``parts`` files, as a landing folder would
    receive them over time."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"{stem}-{k}.parquet")
        pq.write_table(table.slice(k * size, size), path)
        paths.append(path)
    return paths


def feed_only_daily(spark, root):
    feed = landed.read_news_feed(spark, root)
    arts = news_ops.current_articles(news_ops.feed_deliveries(feed))
    return sent_ops.daily_sentiment(
        sent_ops.scored_news(arts, inputs.probabilities(spark, root), inputs.SCORER))


def same(got, expected, key, maps=()):
    problems = mismatches(got, expected.toPandas(), key, maps=maps)
    assert not problems, "\n".join(problems[:10])


def test_stream_news_feed_equals_batch_after_restart(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = land_in_parts(os.path.join(odd, "news_feed.parquet"), scratch, 3, "feed")
    table, ckpt = f"{scratch}/articles", f"{scratch}/ckpt"
    os.rename(parts[0], os.path.join(landing, "feed-0.parquet"))
    jobs.news_feed_job(spark, landing, table, ckpt).awaitTermination()
    for p in parts[1:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    jobs.news_feed_job(spark, landing, table, ckpt, files_per_batch=1).awaitTermination()
    jobs.news_feed_job(spark, landing, table, ckpt).awaitTermination()
    got = ChangeLog(spark, table, jobs.ARTICLE_KEYS).current()
    feed = landed.read_news_feed(spark, odd)
    best = (feed.withColumn("symbol", news_ops.normalize_symbol("symbol"))
            .groupBy("symbol", F.col("id").alias("article_id"))
            .agg(F.max(F.struct("received_at", "feed_offset", "attributes")).alias("v")))
    expected = best.select("symbol", "article_id", F.col("v.attributes.title").alias("title"),
                           F.col("v.attributes.commentCount").alias("comment_count"),
                           F.try_to_date(F.substring("v.attributes.publishOn", 1, 10),
                                         "yyyy-MM-dd").alias("publish_date"),
                           F.col("v.received_at").alias("received_at"),
                           F.col("v.feed_offset").alias("last_offset"))
    same(got, expected, ["symbol", "article_id"])


def test_stream_bars_upsert_equals_ingest(spark, odd):
    same(jobs.stream_bars_upsert(spark, odd), prices.ingest_bars(spark, odd), ["symbol", "date"])


def test_streaming_daily_sentiment_equals_batch_in_several_batches(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land_in_parts(os.path.join(odd, "news_feed.parquet"), landing, 4, "feed")
    jobs.daily_sentiment_job(spark, landing, inputs.probabilities(spark, odd), scratch,
                             f"{scratch}/ckpt", files_per_batch=1).awaitTermination()
    got = ChangeLog(spark, f"{scratch}/daily_sentiment", jobs.DAY_KEYS,
                    bucket_by="symbol").current().select(
        *sent_ops.DAILY_SENTIMENT_COLUMNS)
    same(got, feed_only_daily(spark, odd), ["symbol", "date"], maps=("label_distribution",))


def test_live_signal_override_equals_batch(spark, odd):
    got = jobs.live_signal_override(spark, odd)
    current = inputs.current_signals(spark, odd).select(*jobs.SIGNAL_KEYS, "predicted_signal")
    expected = jobs.adjusted_signals(current, feed_only_daily(spark, odd))
    same(got, expected, ["symbol", "model", "date"])


def test_interleaved_signals_and_news_end_in_the_batch_result(spark, odd, scratch):
    """Files of both inputs land by turns, between stops, signals first."""
    signals, feed = f"{scratch}/signals", f"{scratch}/feed"
    os.makedirs(signals)
    os.makedirs(feed)
    issued = land_in_parts(os.path.join(odd, "model_signals.parquet"), scratch, 4, "signals")
    news_parts = land_in_parts(os.path.join(odd, "news_feed.parquet"), scratch, 3, "feed")
    probabilities = inputs.probabilities(spark, odd)

    def land(*paths):
        for path in paths:
            os.rename(path, os.path.join(signals if "signals-" in path else feed, os.path.basename(path)))
        jobs.live_override_job(spark, signals, feed, probabilities, f"{scratch}/live",
                               files_per_batch=1).awaitTermination()

    land(issued[3])  # restatements come before what they restate
    land(news_parts[2], news_parts[0])
    land(issued[0], issued[1], news_parts[1])
    land(issued[2])
    got = ChangeLog(spark, f"{scratch}/live/adjusted", jobs.SIGNAL_KEYS, bucket_by="symbol").current()
    current = inputs.current_signals(spark, odd).select(*jobs.SIGNAL_KEYS, "predicted_signal")
    same(got, jobs.adjusted_signals(current, feed_only_daily(spark, odd)), ["symbol", "model", "date"])


def test_a_registered_stream_called_again_reads_new_files_only(spark, odd, scratch):
    landing = f"{scratch}/landing/bars.parquet"
    os.makedirs(landing)
    parts = land_in_parts(os.path.join(odd, "bars.parquet"), scratch, 2, "bars")
    for path in parts:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
        got = jobs.stream_bars_upsert(spark, f"{scratch}/landing")
    same(got, prices.ingest_bars(spark, odd), ["symbol", "date"])
    run = run_folder(spark, "stream_bars_upsert", f"{scratch}/landing", jobs.LIVE)
    assert len(ChangeLog(spark, f"{run}/clean_bars", jobs.BAR_KEYS).batches()) == 2


def test_news_upserts_are_idempotent_and_order_free(spark, odd, scratch):
    pages = news_ops.page_deliveries(landed.read_news_pages(spark, odd))
    feed = news_ops.feed_deliveries(landed.read_news_feed(spark, odd))
    expected = news.news_ops.current_articles(pages.unionByName(feed,
                                                                allowMissingColumns=True))
    store = f"{scratch}/a"
    upsert_news(spark, store, feed, 1)
    upsert_news(spark, store, pages, 2)
    upsert_news(spark, store, pages, 3)
    upsert_news(spark, store, pages, 2)
    same(current_view(spark, store), expected, ["symbol", "article_id"])


def test_applied_records_are_kept_as_few_intervals(spark, odd, scratch):
    feed = news_ops.feed_deliveries(landed.read_news_feed(spark, odd))
    records = feed.select("record_id").distinct().count()
    last = feed.agg(F.max("record_id")).first()[0]
    late = feed.where(F.col("record_id") % 1000 == 7)
    store = f"{scratch}/news"
    upsert_news(spark, store, feed.where(F.col("record_id") % 1000 != 7), 1)
    upsert_news(spark, store, feed, 2)  # only the records that were missing count
    same(current_view(spark, store), news_ops.current_articles(feed), ["symbol", "article_id"])
    kept = spark.read.parquet(f"{store}/current").where("symbol is null").select("batch", "applied.*")
    assert kept.where("batch = 1").count() <= last // 1000 + last // BLOCK + 2
    assert kept.where("batch = 2").count() == late.select("record_id").distinct().count()
    assert kept.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] == records


def test_news_csv_roundtrip_is_lossless(spark, odd):
    got = panel.news_csv_roundtrip(spark, odd)
    same(got, news.merge_news_updates(spark, odd), ["symbol", "article_id"])


def test_news_csv_keeps_awkward_titles(spark, scratch):
    from sentibar.sources import csv_exchange
    from sentibar import schemas
    # Made-up titles for the test, with quotes, commas, line breaks and padding.
    titles = ['He said "buy", then sold', "line one\nline two", "  padded  ", "", None,
              "emoji \U0001F680 and été"]
    rows = [("SYM", str(i), "2024-01-05T21:30:00-05:00", None, t, i, None, 1)
            for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, schemas.CURRENT_NEWS)
    csv_exchange.write_news_csv(df, f"{scratch}/csv")
    back = {r.article_id: r.title for r in csv_exchange.read_news_csv(spark,
                                                                      f"{scratch}/csv").collect()}
    assert back == {str(i): t for i, t in enumerate(titles)}


def test_panel_csv_roundtrip_is_lossless(spark, odd):
    got = panel.panel_csv_roundtrip(spark, odd)
    expected = panel.panel(spark, odd).select(*got.columns)
    same(got, expected, ["symbol", "date"], maps=("label_distribution",))


def test_panel_upsert_equals_full_rebuild_and_reruns_cleanly(spark, odd, scratch):
    got = refresh.panel_daily_upsert(spark, odd)
    expected = panel.panel(spark, odd).select(*refresh.UPSERT_COLUMNS)
    same(got, expected, ["symbol", "date"])
    store = f"{scratch}/panel"
    full = refresh.Landed.read(spark, odd)
    refresh.update_panel(spark, full, store, 1)
    again = refresh.update_panel(spark, full, store, 2)
    assert spark.read.parquet(f"{store}/changed/gen=2").count() == 0
    same(again.select(*refresh.UPSERT_COLUMNS), expected, ["symbol", "date"])


def test_panel_update_finds_rows_that_land_late_with_early_delivery_times(spark, odd, scratch):
    full = refresh.Landed.read(spark, odd)
    half = replace(full, news_feed=full.news_feed.where("pmod(xxhash64(id), 2) = 0"))
    store = f"{scratch}/late"
    refresh.update_panel(spark, half, store, 1)
    updated = refresh.update_panel(spark, full, store, 2).select(*refresh.UPSERT_COLUMNS)
    expected = panel.panel(spark, odd).select(*refresh.UPSERT_COLUMNS)
    same(updated, expected, ["symbol", "date"])


def test_daily_refresh_resumes_after_a_stop(spark, odd, scratch, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    folder = shutil.copytree(odd, f"{scratch}/landed")
    with monkeypatch.context() as m:
        m.setattr(sig_ops, "sweep_ledger", stop)
        with pytest.raises(RuntimeError):
            refresh.daily_refresh(spark, folder)
    with monkeypatch.context() as m:
        m.setattr(sent_ops, "daily_sentiment", stop)  # finished before the stop
        resumed = refresh.daily_refresh(spark, folder)
    expected = strategy.sweep(spark, odd).select(*refresh.REFRESH_COLUMNS)
    same(resumed, expected, ["symbol", "model", "strategy"])
    again = refresh.daily_refresh(spark, folder)
    assert again.count() == expected.count()


def test_change_log_snapshots_do_not_change_results(spark, scratch):
    log = ChangeLog(spark, f"{scratch}/log", ["k"])
    schema = "k string, v int"
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.write(spark.createDataFrame([("a", 2)], schema), 1)
    log.write(spark.createDataFrame([("c", 1)], schema), 2,
              deleted=spark.createDataFrame([("b",)], "k string"))
    before = sorted(map(tuple, log.current().collect()))
    log.compact(2)
    assert sorted(map(tuple, log.current().collect())) == before == [("a", 2), ("c", 1)]
    log.write(spark.createDataFrame([("c", 5), ("b", 7)], schema), 3)
    assert sorted(map(tuple, log.current().collect())) == [("a", 2), ("b", 7), ("c", 5)]
    assert sorted(map(tuple, log.current(upto=1).collect())) == [("a", 2), ("b", 1)]


def test_bucketed_change_log_reads_only_touched_buckets(spark, scratch):
    log = ChangeLog(spark, f"{scratch}/blog", ["symbol", "k"], bucket_by="symbol", buckets=8)
    schema = "symbol string, k string, v int"
    rows = spark.createDataFrame([(f"S{i}", "x", i) for i in range(20)], schema)
    log.write(rows, 0)
    log.write(spark.createDataFrame([("S3", "x", 33)], schema), 1,
              deleted=spark.createDataFrame([("S4", "x")], "symbol string, k string"))
    full = {r.symbol: r.v for r in log.current().collect()}
    assert full["S3"] == 33 and "S4" not in full and len(full) == 19
    some = log.buckets_of(spark.createDataFrame([("S3", "x", 0)], schema))
    part = {r.symbol: r.v for r in log.current(buckets=some).collect()}
    assert part["S3"] == 33 and set(part) <= set(full) and len(part) < len(full)
    log.compact(1)
    assert {r.symbol: r.v for r in log.current().collect()} == full


def test_each_panel_update_computes_its_rows_once(spark, small, scratch, monkeypatch):
    read, write = [], refresh.ChangeLog.write

    def noted(log, rows, *args, **kwargs):
        read.append(rows.inputFiles())
        write(log, rows, *args, **kwargs)

    monkeypatch.setattr(refresh.ChangeLog, "write", noted)
    tables = refresh.Landed.read(spark, small)
    refresh.update_panel(spark, tables, scratch, 1)
    assert read[0] and all(scratch in path for path in read[0])


def test_daily_sentiment_reads_no_titles(spark, small):
    plan = inputs.daily_sentiment(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "publishOn" in plan and "title" not in plan


def test_copies_are_dropped_where_a_news_batch_is_merged(spark, small, scratch, monkeypatch):
    plans, write = [], ChangeLog.write

    def noted(log, rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(log, rows, *args, **kwargs)

    monkeypatch.setattr(ChangeLog, "write", noted)
    upsert_news(spark, scratch, news_ops.page_deliveries(landed.read_news_pages(spark, small)), 1)
    assert re.search(r"hashpartitioning\(symbol#\d+, article_id#\d+, \d+\)", plans[0])
    assert not re.search(r"hashpartitioning\(symbol#\d+, article_id#\d+, source", plans[0])


def test_sentiment_reads_no_titles_from_the_news_store(spark, small, scratch):
    pages = news_ops.page_deliveries(landed.read_news_pages(spark, small))
    whole = upsert_news(spark, scratch, pages, 1)
    view = current_view(spark, scratch, title=False)
    same(view, whole.drop("title"), ["symbol", "article_id"])
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "publish_text" in plan and "title" not in plan
