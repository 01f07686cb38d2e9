"""The current news table, maintained by upserting batches of deliveries.

The store is a keyed change log bucketed by symbol: one row per symbol and
article with the winning delivery's ordering key and the delivery count.
Upserting batch ``n`` skips records already applied, merges the rest with the
stored rows of the touched articles, and records the changed rows as batch ``n``.

Which records were applied is kept as intervals of their ids, one row for
thousands of records, in the same write as the articles: a stop leaves both or
neither.  These rows have no symbol, so they share one bucket and an upsert
doesn't read what every earlier delivery was.

Re-running batch ``n`` reads the same state (batches before ``n``) and
rewrites the same rows, and re-sending deliveries under a new batch id
changes nothing, so upserts are idempotent and safe to retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibar.functions.dates import written_date
from sentibar.operators.news import CURRENT_COLUMNS, delivery_rank
from sentibar.streaming.changelog import ChangeLog

ARTICLE = ["symbol", "article_id"]
IDENTITY = ["symbol", "article_id", "source", "record_id", "position"]
#: Intervals end at multiples of this, so that a record's interval is found by an equi-join.
BLOCK = 1 << 16


def _log(spark: SparkSession, store: str) -> ChangeLog:
    return ChangeLog(spark, f"{store}/current", ARTICLE, bucket_by="symbol")


#: What is kept of an article's latest delivery; its ordering key ``k`` holds when and where it came.
WINNER = ["publish_text", "title", "comment_count"]


def _winner():
    return F.struct(delivery_rank().alias("k"), *WINNER)


def _stored_winner(columns: list[str]):
    return F.struct("w.k", *[f"w.{c}" for c in columns]).alias("w")


def record_intervals(deliveries: DataFrame) -> DataFrame:
    """``source, block, first, last`` of the record ids in ``deliveries``: neighbouring
    ids of a block form one interval."""
    ids = (deliveries.select("source", F.expr(f"record_id div {BLOCK}").alias("block"), "record_id")
           .repartition("source", "block").distinct())  # the window needs whole blocks too
    place = F.row_number().over(Window.partitionBy("source", "block").orderBy("record_id"))
    return (ids.withColumn("island", F.col("record_id") - place).groupBy("source", "block", "island")
            .agg(F.min("record_id").alias("first"), F.max("record_id").alias("last")).drop("island"))


def _unapplied(deliveries: DataFrame, applied: DataFrame) -> DataFrame:
    """Deliveries whose record lies in none of the ``applied`` intervals."""
    d, a = deliveries.alias("d"), applied.alias("a")
    return d.join(a, (F.col("d.source") == F.col("a.source"))
                  & (F.expr(f"d.record_id div {BLOCK}") == F.col("a.block"))
                  & F.col("d.record_id").between(F.col("a.first"), F.col("a.last")), "left_anti")


def upsert_news(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Apply a batch of deliveries (``news_deliveries`` columns) as batch
    ``batch_id`` and return the current news table after it.  A record comes with all
    its deliveries at once."""
    log = _log(spark, store)
    fresh = batch.select(*IDENTITY, "delivered_at", "publish_text", "title",
                         "comment_count").repartition(*ARTICLE).dropDuplicates(IDENTITY)
    no_symbol = spark.range(1).select(F.lit(None).cast("string").alias("symbol"))
    applied = log.current(upto=batch_id - 1, buckets=log.buckets_of(no_symbol))
    if applied is not None:
        fresh = _unapplied(fresh, applied.where("symbol is null").select("applied.*"))
    fresh = fresh.persist()
    merged = (fresh.groupBy(*ARTICLE)
              .agg(F.max(_winner()).alias("w"), F.count(F.lit(1)).alias("deliveries")))
    if applied is not None:
        stored = log.current(upto=batch_id - 1, buckets=log.buckets_of(fresh),
                             values=[_stored_winner(WINNER), "deliveries"]).select(
            *ARTICLE, F.col("w").alias("w_old"), F.col("deliveries").alias("n_old"))
        merged = (merged.join(stored, ARTICLE, "left")
                  .select(*ARTICLE, F.greatest("w", "w_old").alias("w"),
                          (F.col("deliveries") + F.coalesce("n_old", F.lit(0))).alias("deliveries")))
    interval = F.struct("source", "block", "first", "last")
    intervals = record_intervals(fresh).select(
        F.concat_ws(":", "source", "first", "last").alias("article_id"), interval.alias("applied"))
    changes = merged.unionByName(intervals, allowMissingColumns=True).persist()
    log.write(changes, batch_id)
    log.maybe_compact(batch_id)
    changes.unpersist()
    fresh.unpersist()
    return current_view(spark, store)


def current_view(spark: SparkSession, store: str, title: bool = True) -> DataFrame:
    """The current news table after the last applied batch.

    Titles take up most of what is shuffled, so readers that don't need them leave
    them out by ``title``."""
    kept = [c for c in WINNER if title or c != "title"]
    state = _log(spark, store).current(values=[_stored_winner(kept), "deliveries"])
    if state is None:
        raise FileNotFoundError(f"no news batch applied below {store}")
    return state.where("symbol is not null").select(
        "symbol", "article_id", *[f"w.{c}" for c in kept],
        written_date(F.col("w.publish_text")).alias("publish_date"),
        F.col("w.k.k_time").alias("delivered_at"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
    ).select(*[c for c in CURRENT_COLUMNS if title or c != "title"])
