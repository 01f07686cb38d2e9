"""Readers for landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentibar import schemas


def table_path(root: str, name: str) -> str:
    """Location of landed table ``name`` below ``root`` (one Parquet dataset each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``root`` with its declared schema."""
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def version(spark: SparkSession, root: str, names: tuple[str, ...]) -> str:
    """Changes when a file of the tables ``names`` is added, replaced or removed.
    Only the list of files is read, not what they hold."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(root, name) for name in names]))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count(F.lit(1)).alias("files"), F.sum(each).alias("digest")).first()
    return f"{found.files}_{found.digest}"


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "bars")


def read_news_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "news_pages")


def read_news_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "news_feed")


def read_article_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "article_scores")


def read_model_signals(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "model_signals")


def read_override_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "override_grid")


# Column names of the price vendor's daily history files, in file order,
# and the library's names for them.
VENDOR_BAR_COLUMNS = [("Date", "date"), ("Adj Close", "adj_close"), ("Close", "close"),
                      ("High", "high"), ("Low", "low"), ("Open", "open"), ("Volume", "volume")]


def read_vendor_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily history files as the price vendor writes them (header ``Date,
    Adj Close, Close, High, Low, Open, Volume``), landed below ``path`` in
    ``symbol=<SYMBOL>`` folders; returns the ``bars`` columns, with the file's
    modification time as ``ingested_at`` so later deliveries win."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name, _ in VENDOR_BAR_COLUMNS])
    # The folder's symbol is declared too: guessed, ``0700`` would become a number.
    schema = schema.add("symbol", T.StringType())
    raw = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
           .schema(schema).csv(path)
           .withColumn("ingested_at", F.col("_metadata.file_modification_time")))
    typed = [F.try_to_date(F.col("Date"), "yyyy-MM-dd").alias("date")]
    for name, out in VENDOR_BAR_COLUMNS[1:]:
        kind = "bigint" if out == "volume" else "double"
        typed.append(F.col(f"`{name}`").try_cast(kind).alias(out))
    return raw.select(F.upper(F.trim(F.col("symbol"))).alias("symbol"), *typed, "ingested_at")


def read_news_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """News API pages landed as JSON (one page object per line) below ``path``
    in ``symbol=<symbol>`` folders, read with the declared page schema; page
    metadata missing from the files is NULL."""
    page = spark.read.schema(schemas.NEWS_PAGES).json(path)
    if "symbol" in page.columns:
        return page
    return page.withColumn("symbol", F.lit(None).cast("string"))
