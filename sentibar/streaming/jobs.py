"""Structured Streaming jobs that keep current tables up to date.

Each job reads a landing folder as a file stream with a declared schema,
keeps the current version of every key in a stateful aggregation (state
and progress live in the checkpoint folder, so a stopped job resumes where
it left off and a replayed micro-batch recomputes the same rows), and
upserts the touched keys into a ``ChangeLog`` sink.  No watermark is set:
late records, even weeks late, still replace older versions.

The ``*_job`` functions take explicit folders and return the running
``StreamingQuery`` (or run to completion with ``available_now``); the
functions of (spark, root) run a job over the landed tables and return the
resulting current table.  These keep one folder for each ``root``: called
again, after a stop or when files were added, they go on where they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentibar import schemas
from sentibar.functions.dates import written_date
from sentibar.functions.numeric import nan_to_null
from sentibar.functions.signals import override_signal
from sentibar.operators import sentiment as sent_ops
from sentibar.operators.news import normalize_symbol
from sentibar.plans import inputs, storage
from sentibar.schemas import CLEAN_BAR_COLUMNS, PRICE_COLUMNS
from sentibar.session import run_folder
from sentibar.streaming.changelog import ChangeLog

ARTICLE_KEYS = ["symbol", "article_id"]
BAR_KEYS = ["symbol", "date"]
SIGNAL_KEYS = ["symbol", "model", "date"]
DAY_KEYS = ["symbol", "date"]
#: Names the one run of a stream over a landing folder.
LIVE = "live"


def read_stream(spark: SparkSession, folder: str, schema, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder``, or one file (optionally only files
    matching ``pattern``), with a declared schema."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _table(root: str, name: str) -> str:
    """Path of a landed table, be it one file or a folder of files: a file stream
    takes a single file only through a pattern."""
    return f"{root}/{{{name}.parquet}}"


def _start(agg: DataFrame, sink, checkpoint: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- news feed

def current_feed_articles(feed: DataFrame) -> DataFrame:
    """Stateful current version per (symbol, article): latest received_at,
    ties to the larger feed offset."""
    rec = feed.select(
        normalize_symbol("symbol").alias("symbol"), F.col("id").alias("article_id"),
        F.struct(F.col("received_at"), F.col("feed_offset"),
                 F.col("attributes.title").alias("title"),
                 F.col("attributes.commentCount").alias("comment_count"),
                 F.col("attributes.publishOn").alias("publish_text")).alias("v"))
    return rec.groupBy(*ARTICLE_KEYS).agg(F.max("v").alias("v"))


def _article_rows(agg: DataFrame) -> DataFrame:
    return agg.select(*ARTICLE_KEYS, F.col("v.title").alias("title"),
                      F.col("v.comment_count").alias("comment_count"),
                      written_date(F.col("v.publish_text")).alias("publish_date"),
                      F.col("v.received_at").alias("received_at"),
                      F.col("v.feed_offset").alias("last_offset"))


def news_feed_job(spark: SparkSession, feed_folder: str, table: str, checkpoint: str,
                  pattern: str | None = None, available_now: bool = True,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Stream feed records into the current article table at ``table``."""
    log = ChangeLog(spark, table, ARTICLE_KEYS)
    feed = read_stream(spark, feed_folder, schemas.NEWS_FEED, pattern, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(_article_rows(batch), batch_id)
        log.maybe_compact(batch_id)

    return _start(current_feed_articles(feed), sink, checkpoint, available_now, "news_feed")


def stream_news_feed(spark: SparkSession, root: str) -> DataFrame:
    """Current per-symbol feed articles after consuming the whole feed."""
    run = run_folder(spark, "stream_news_feed", root, LIVE)
    news_feed_job(spark, _table(root, "news_feed"), f"{run}/current_feed",
                  f"{run}/checkpoint").awaitTermination()
    return ChangeLog(spark, f"{run}/current_feed", ARTICLE_KEYS).current()


# --------------------------------------------------------------------- bars

def current_bars(bars: DataFrame) -> DataFrame:
    """Stateful clean bar per (symbol, date): the latest ingested_at wins;
    an equal ingested_at is an identical repeat and changes nothing."""
    payload = F.struct(F.col("ingested_at"), *[F.col(c) for c in [*PRICE_COLUMNS, "volume"]])
    return bars.groupBy(*BAR_KEYS).agg(F.max(payload).alias("v"))


def bars_job(spark: SparkSession, bars_folder: str, table: str, checkpoint: str,
             pattern: str | None = None, available_now: bool = True,
             files_per_batch: int | None = None) -> StreamingQuery:
    """Stream vendor bar deliveries into the clean bars table at ``table``."""
    log = ChangeLog(spark, table, BAR_KEYS)
    bars = read_stream(spark, bars_folder, schemas.BARS, pattern, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*BAR_KEYS,
                            *[nan_to_null(F.col(f"v.{c}")).alias(c) for c in PRICE_COLUMNS],
                            F.col("v.volume").alias("volume"))
        log.write(rows, batch_id)
        log.maybe_compact(batch_id)

    return _start(current_bars(bars), sink, checkpoint, available_now, "bars")


def stream_bars_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The clean bars table after streaming every delivery."""
    run = run_folder(spark, "stream_bars_upsert", root, LIVE)
    bars_job(spark, _table(root, "bars"), f"{run}/clean_bars", f"{run}/checkpoint").awaitTermination()
    return ChangeLog(spark, f"{run}/clean_bars", BAR_KEYS).current().select(*CLEAN_BAR_COLUMNS)


# ---------------------------------------------------------- daily sentiment

def _probabilities(spark: SparkSession, root: str, run: str) -> DataFrame:
    """Headline probabilities, written once so that batches only look them up."""
    return storage.write_table(inputs.probabilities(spark, root), f"{run}/probabilities")


def _revise_days(spark: SparkSession, articles: ChangeLog, days: ChangeLog,
                 probabilities: DataFrame, touched: DataFrame, batch_id: int) -> DataFrame:
    """Recompute daily sentiment of every (symbol, date) touched by this
    batch - old and new days of each updated article - and record revised
    rows, or tombstones for days left without scored news.  Returns the
    touched days."""
    buckets = articles.buckets_of(touched)
    before = articles.current(upto=batch_id - 1, buckets=buckets)
    new_days = touched.select("symbol", F.col("publish_date").alias("date"))
    if before is not None:
        old_days = (before.join(touched.select(*ARTICLE_KEYS), ARTICLE_KEYS, "left_semi")
                    .select("symbol", F.col("publish_date").alias("date")))
        new_days = new_days.unionByName(old_days)
    affected = new_days.where(F.col("date").isNotNull()).distinct().persist()
    articles.write(touched, batch_id)
    now = articles.current(upto=batch_id, buckets=buckets)
    if now is None:  # no article has come yet
        return affected
    scope = now.join(affected.withColumnRenamed("date", "publish_date"),
                     ["symbol", "publish_date"], "left_semi")
    revised = sent_ops.daily_sentiment(sent_ops.scored_news(scope, probabilities,
                                                            inputs.SCORER)).persist()
    gone = affected.join(revised.select(*DAY_KEYS), DAY_KEYS, "left_anti")
    days.write(revised, batch_id, deleted=gone)
    revised.unpersist()
    articles.maybe_compact(batch_id)
    days.maybe_compact(batch_id)
    return affected


def daily_sentiment_job(spark: SparkSession, feed_folder: str, probabilities: DataFrame,
                        out: str, checkpoint: str, pattern: str | None = None,
                        available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Stream the feed into current articles (``out/articles``) and revised
    daily sentiment (``out/daily_sentiment``)."""
    articles = ChangeLog(spark, f"{out}/articles", ARTICLE_KEYS, bucket_by="symbol")
    days = ChangeLog(spark, f"{out}/daily_sentiment", DAY_KEYS, bucket_by="symbol")
    feed = read_stream(spark, feed_folder, schemas.NEWS_FEED, pattern, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        touched = _article_rows(batch).persist()
        _revise_days(spark, articles, days, probabilities, touched, batch_id).unpersist()
        touched.unpersist()

    return _start(current_feed_articles(feed), sink, checkpoint, available_now,
                  "daily_sentiment")


def streaming_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily sentiment of the current feed articles after consuming the feed."""
    run = run_folder(spark, "streaming_daily_sentiment", root, LIVE)
    daily_sentiment_job(spark, _table(root, "news_feed"), _probabilities(spark, root, run), run,
                        f"{run}/checkpoint").awaitTermination()
    return (ChangeLog(spark, f"{run}/daily_sentiment", DAY_KEYS, bucket_by="symbol").current()
            .select(*sent_ops.DAILY_SENTIMENT_COLUMNS))


# ------------------------------------------------------ live signal override

def adjusted_signals(signals: DataFrame, days: DataFrame | None, lower: float = -10.0,
                     upper: float = 10.0) -> DataFrame:
    """Signals with the day's sentiment score (0 without a row) and the
    override applied."""
    if days is None:
        scored = signals.withColumn("sentiment_score", F.lit(0.0))
    else:
        scores = days.select(*DAY_KEYS, F.col("sentiment_score").alias("_s"))
        scored = (signals.join(scores, DAY_KEYS, "left")
                  .withColumn("sentiment_score", F.coalesce("_s", F.lit(0.0))).drop("_s"))
    return scored.withColumn("adjusted_signal", override_signal(
        "predicted_signal", "sentiment_score", lower, upper)).select(
        *SIGNAL_KEYS, "predicted_signal", "sentiment_score", "adjusted_signal")


def current_records(signals: DataFrame, feed: DataFrame) -> DataFrame:
    """Stateful current version of every signal and every article, in one stream.

    Both are keyed records of which the latest version counts.  ``name`` is a signal's
    model or an article's id; ``v`` holds the version's order first, then its values.
    """
    values = {"predicted_signal": "int", "title": "string", "comment_count": "long",
              "publish_text": "string"}

    def records(df: DataFrame, kind: str, symbol, name: str, date, time: str, number: str,
                **given) -> DataFrame:
        payload = [given.get(v, F.lit(None)).cast(t).alias(v) for v, t in values.items()]
        return df.select(F.lit(kind).alias("kind"), symbol.alias("symbol"), F.col(name).alias("name"),
                         date.alias("date"), F.struct(F.col(time).alias("received_at"),
                                                      F.col(number).alias("feed_offset"), *payload).alias("v"))

    both = records(signals, "signal", F.col("symbol"), "model", F.col("date"), "issued_at", "signal_id",
                   predicted_signal=F.col("predicted_signal")).unionByName(
        records(feed, "article", normalize_symbol("symbol"), "id", F.lit(None).cast("date"),
                "received_at", "feed_offset", title=F.col("attributes.title"),
                comment_count=F.col("attributes.commentCount"), publish_text=F.col("attributes.publishOn")))
    return both.groupBy("kind", "symbol", "name", "date").agg(F.max("v").alias("v"))


def live_override_job(spark: SparkSession, signals_folder: str, feed_folder: str,
                      probabilities: DataFrame, out: str, signals_pattern: str | None = None,
                      feed_pattern: str | None = None, available_now: bool = True,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Stream signals and feed news into the adjusted signals at ``out/adjusted``.

    One query reads both inputs and is the only writer, so its batch numbers order all
    changes: each batch first revises sentiment days, then adjusts its own signals and
    all current ones on revised days.  A replayed batch writes the same rows again.
    """
    articles = ChangeLog(spark, f"{out}/articles", ARTICLE_KEYS, bucket_by="symbol")
    days = ChangeLog(spark, f"{out}/daily_sentiment", DAY_KEYS, bucket_by="symbol")
    signals = ChangeLog(spark, f"{out}/signals", SIGNAL_KEYS, bucket_by="symbol")
    adjusted = ChangeLog(spark, f"{out}/adjusted", SIGNAL_KEYS, bucket_by="symbol")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = storage.write_table(batch, f"{out}/last_batch")
        news = _article_rows(batch.where("kind = 'article'").withColumnRenamed("name", "article_id"))
        revised = _revise_days(spark, articles, days, probabilities, news, batch_id)
        issued = batch.where("kind = 'signal'").select(
            "symbol", F.col("name").alias("model"), "date", "v.predicted_signal")
        signals.write(issued, batch_id)
        touched = issued.select(*DAY_KEYS).unionByName(revised).distinct().persist()
        buckets = signals.buckets_of(touched)
        current = signals.current(upto=batch_id, buckets=buckets)
        if current is not None:
            scores = days.current(upto=batch_id, buckets=buckets)
            adjusted.write(adjusted_signals(current.join(touched, DAY_KEYS, "left_semi"), scores), batch_id)
        for log in (signals, adjusted):
            log.maybe_compact(batch_id)
        touched.unpersist()
        revised.unpersist()

    records = current_records(
        read_stream(spark, signals_folder, schemas.MODEL_SIGNALS, signals_pattern, files_per_batch),
        read_stream(spark, feed_folder, schemas.NEWS_FEED, feed_pattern, files_per_batch))
    return _start(records, sink, f"{out}/checkpoint", available_now, "live_override")


def live_signal_override(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted current signals after both streams are consumed."""
    run = run_folder(spark, "live_signal_override", root, LIVE)
    live_override_job(spark, _table(root, "model_signals"), _table(root, "news_feed"),
                      _probabilities(spark, root, run), run).awaitTermination()
    return ChangeLog(spark, f"{run}/adjusted", SIGNAL_KEYS, bucket_by="symbol").current().select(
        *SIGNAL_KEYS, "predicted_signal", "sentiment_score", "adjusted_signal")
