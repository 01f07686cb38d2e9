"""News articles: flattening landed pages, unifying sources, current versions.

News arrives from two sources: paged history backfills (one row per fetched
page with a ``data`` array of articles) and a live feed (one row per
delivered article record).  Both are normalised to *deliveries* with the
same columns:

``source`` ('page' | 'feed'), ``record_id`` (page_id | feed_offset),
``position`` (1-based element index | 1), ``symbol`` (trimmed, upper case),
``article_id``, ``item_type``, ``publish_text``, ``title``, ``comment_count``,
``delivered_at`` (fetched_at | received_at), ``page_number`` (pages only).

The current article table keeps, per (symbol, article_id), the latest
delivery; it is a plain grouped aggregate of a struct whose leading fields
are the ordering key, so it partially aggregates before the shuffle even
for the symbols that carry most of the news.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentibar.functions.dates import iso_instant, written_date


def normalize_symbol(col: Column | str) -> Column:
    """Symbols compare trimmed and upper-cased, so case and padding never split a stock."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def page_articles(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``data`` array (empty pages give
    none; repeats are kept), with the page's request window alongside."""
    exploded = pages.select(
        "page_id", "symbol", "page_number", "since_epoch", "until_epoch", "fetched_at",
        F.posexplode("data").alias("pos0", "a"))
    return exploded.select(
        "page_id",
        (F.col("pos0") + 1).cast("int").alias("position"),
        normalize_symbol("symbol").alias("symbol"),
        F.col("a.id").alias("article_id"),
        F.col("a.type").alias("item_type"),
        F.col("a.attributes.publishOn").alias("published_at_text"),
        F.col("a.attributes.title").alias("title"),
        F.col("a.attributes.commentCount").alias("comment_count"),
        "fetched_at", "page_number", "since_epoch", "until_epoch",
    )


FLAT_PAGE_COLUMNS = ["page_id", "position", "symbol", "article_id", "item_type",
                     "published_at_text", "title", "comment_count", "fetched_at"]


def flatten_news_pages(pages: DataFrame) -> DataFrame:
    """Flat article rows of landed pages with snake_case columns."""
    return page_articles(pages).select(*FLAT_PAGE_COLUMNS)


def news_scope_filter(pages: DataFrame) -> DataFrame:
    """Page articles published inside the window their request asked for
    (both ends inclusive); unparseable or missing publish times are dropped."""
    arts = page_articles(pages).withColumn("published_at", iso_instant("published_at_text"))
    inside = F.col("published_at").between(F.timestamp_seconds("since_epoch"),
                                           F.timestamp_seconds("until_epoch"))
    return (arts.where(inside)
            .select("page_id", "position", "symbol", "article_id", "published_at"))


DELIVERY_COLUMNS = ["source", "record_id", "position", "symbol", "article_id", "item_type",
                    "publish_text", "title", "comment_count", "delivered_at", "page_number"]


def page_deliveries(pages: DataFrame) -> DataFrame:
    """Page elements as deliveries."""
    return page_articles(pages).select(
        F.lit("page").alias("source"), F.col("page_id").alias("record_id"), "position",
        "symbol", "article_id", "item_type", F.col("published_at_text").alias("publish_text"),
        "title", "comment_count", F.col("fetched_at").alias("delivered_at"), "page_number")


def feed_deliveries(feed: DataFrame) -> DataFrame:
    """Live feed records as deliveries (no page number)."""
    return feed.select(
        F.lit("feed").alias("source"), F.col("feed_offset").alias("record_id"),
        F.lit(1).alias("position"), normalize_symbol("symbol").alias("symbol"),
        F.col("id").alias("article_id"), F.col("type").alias("item_type"),
        F.col("attributes.publishOn").alias("publish_text"),
        F.col("attributes.title").alias("title"),
        F.col("attributes.commentCount").alias("comment_count"),
        F.col("received_at").alias("delivered_at"))


def news_deliveries(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """Every page element and every feed record, appended by column name;
    nothing is deduplicated.  ``page_number`` is NULL for feed rows."""
    return page_deliveries(pages).unionByName(feed_deliveries(feed), allowMissingColumns=True)


def union_news_sources(pages: DataFrame, feed: DataFrame) -> DataFrame:
    return news_deliveries(pages, feed).select(
        "source", "record_id", "position", "symbol", "article_id", "comment_count", "title",
        "delivered_at", "page_number")


def article_publish_dates(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """Calendar publish date as written in the source's local time, per record."""
    return news_deliveries(pages, feed).select(
        "source", "record_id", "position", "article_id",
        written_date("publish_text").alias("publish_date"))


def delivery_rank(source: Column | None = None) -> Column:
    """Ordering key of a delivery: later delivery time first, then feed over
    page, then the larger record id, then the smaller position."""
    src = F.col("source") if source is None else source
    return F.struct(
        F.col("delivered_at").alias("k_time"),
        F.when(src == "feed", F.lit(1)).otherwise(F.lit(0)).alias("k_feed"),
        F.col("record_id").alias("k_record"),
        (-F.col("position")).alias("k_pos"),
    )


CURRENT_COLUMNS = ["symbol", "article_id", "publish_text", "publish_date", "title",
                   "comment_count", "delivered_at", "deliveries"]


def current_articles(deliveries: DataFrame, title: bool = True) -> DataFrame:
    """One row per (symbol, article_id): the winning (latest) delivery's
    columns and the number of deliveries.  Order- and batch-independent.

    Titles take up most of what is shuffled, so readers that don't need them leave
    them out by ``title``."""
    titles = ["title"] if title else []
    payload = F.struct(delivery_rank().alias("k"), "publish_text", *titles, "comment_count")
    best = (deliveries.groupBy("article_id", "symbol")
            .agg(F.max(payload).alias("w"), F.count(F.lit(1)).alias("deliveries")))
    return best.select(
        "symbol", "article_id",
        F.col("w.publish_text").alias("publish_text"),
        written_date(F.col("w.publish_text")).alias("publish_date"),
        *[F.col(f"w.{c}").alias(c) for c in (*titles, "comment_count")],
        F.col("w.k.k_time").alias("delivered_at"),
        "deliveries",
    )


def news_duplicate_audit(deliveries: DataFrame) -> DataFrame:
    """Per symbol: deliveries, distinct articles, repeats, page-only repeats,
    and articles seen only in the feed or only in pages.

    Aggregates first by (symbol, article_id) - partial aggregation keeps the
    hot symbols cheap - then by symbol.
    """
    is_page = F.col("source") == "page"
    per_article = (deliveries.groupBy("symbol", "article_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(is_page).alias("n_page"),
                        F.count_if(~is_page).alias("n_feed")))
    n_page = F.col("n_page")
    return (per_article.groupBy("symbol")
            .agg(F.sum("n").alias("deliveries"),
                 F.count(F.lit(1)).alias("articles"),
                 F.sum(F.when(n_page > 1, n_page - 1).otherwise(F.lit(0))).alias("page_repeats"),
                 F.count_if((F.col("n_feed") > 0) & (n_page == 0)).alias("feed_only"),
                 F.count_if((n_page > 0) & (F.col("n_feed") == 0)).alias("page_only"))
            .select("symbol", F.col("deliveries").cast("bigint").alias("deliveries"),
                    "articles",
                    (F.col("deliveries") - F.col("articles")).cast("bigint").alias("repeated"),
                    F.col("page_repeats").cast("bigint").alias("page_repeats"),
                    "feed_only", "page_only"))


def news_in_scope(articles: DataFrame, symbols: list[str] | None, since_epoch: int,
                  until_epoch: int, published: str = "published_at") -> DataFrame:
    """Articles of the given symbols (all when None) published between two
    epoch seconds, both ends inclusive - the scope a backfill asks for."""
    inside = F.col(published).between(F.timestamp_seconds(F.lit(since_epoch)),
                                      F.timestamp_seconds(F.lit(until_epoch)))
    if symbols is not None:
        inside = inside & F.col("symbol").isin([s.strip().upper() for s in symbols])
    return articles.where(inside)
