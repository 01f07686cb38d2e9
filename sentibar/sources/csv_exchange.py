"""CSV exchange of the panel and the current news table.

CSV is kept for handing tables to spreadsheet-style consumers.  Writing is
lossless for these tables: fields with commas, quotes or line breaks are
quoted with quotes doubled, leading and trailing spaces are kept, NULL is an
empty field and an empty string a quoted empty field, timestamps keep
microseconds, and maps travel as JSON object text.  Reading always uses a
declared schema and allows records spanning lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentibar import schemas

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TS_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# When reading, an unquoted empty field is reported as this marker and so
# becomes NULL, while a quoted empty field stays an empty string.
_NULL_MARKER = "\u0000null\u0000"

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE", "emptyValue": "",
                "nullValue": _NULL_MARKER}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files at ``path`` (replacing that folder)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def map_as_json(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.to_json(F.col(column)))


def parse_label_map(df: DataFrame, column: str = "label_distribution") -> DataFrame:
    """JSON object text -> MAP<STRING, BIGINT>; anything else becomes NULL."""
    return df.withColumn(column, F.from_json(F.col(column), schemas.LABEL_MAP))


def _as_text_schema(schema: T.StructType, column: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType() if f.name == column else f.dataType)
                         for f in schema.fields])


def write_panel_csv(panel: DataFrame, path: str) -> None:
    write_csv(map_as_json(panel.select(*schemas.PANEL.fieldNames()), "label_distribution"), path)


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    text = read_csv(spark, path, _as_text_schema(schemas.PANEL, "label_distribution"))
    return parse_label_map(text)


def with_row_index(df: DataFrame, name: str) -> DataFrame:
    """Prepend a contiguous 0-based row index without moving rows to one task.

    Each row's ``monotonically_increasing_id`` encodes its partition and its
    position inside it; one small aggregate counts rows per partition and a
    running sum over those counts (one row per partition) gives each
    partition's offset.  ``df`` must be deterministic (e.g. read from files).
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumns({"_part": F.shiftright("_mid", 33),
                                 "_row": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))})
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).select("_part", F.coalesce("_offset", F.lit(0))
                                                    .alias("_offset"))
    indexed = tagged.join(F.broadcast(offsets), "_part", "inner")
    return indexed.select((F.col("_offset") + F.col("_row")).alias(name),
                          *[F.col(c) for c in df.columns])


NEWS_INDEX = "_c0"


def write_news_csv(news: DataFrame, path: str) -> None:
    """Current news as CSV whose first column has an empty header and holds a
    0-based row index."""
    indexed = with_row_index(news.select(*schemas.CURRENT_NEWS.fieldNames()), NEWS_INDEX)
    write_csv(indexed.withColumnRenamed(NEWS_INDEX, ""), path)


def read_news_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField(NEWS_INDEX, T.LongType()),
                           *schemas.CURRENT_NEWS.fields])
    return read_csv(spark, path, schema).drop(NEWS_INDEX)
