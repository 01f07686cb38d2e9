"""Labelled price features: clean bars plus barrier label and six indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentibar.operators import series
from sentibar.operators.ewm import ema, ewm_volatility
from sentibar.operators.labels import triple_barrier_labels
from sentibar.schemas import CLEAN_BAR_COLUMNS

INDICATORS = ["sma_20", "sma_50", "ema_20", "volatility_20", "rsi", "momentum_10"]
FEATURE_COLUMNS = [*CLEAN_BAR_COLUMNS, "label", *INDICATORS]
#: Bars that one task holds at about the most while it computes a symbol's windows.
BARS_EACH = 50_000


def price_series(clean: DataFrame, t: int = 10, devs: float = 2.5, span: int = 20) -> DataFrame:
    """Every clean bar with ``close_filled``, ``ret``, ``vol``, ``label`` and the
    six indicators, all over the symbol's full history (no row dropped).

    Labels and the strength index use the forward-filled close; moving
    averages, rolling volatility and momentum use the raw close; the EMA runs
    over the forward-filled close.

    The windows need many times the memory and time that the few bytes of a bar suggest,
    so symbols are dealt to as many partitions as the session shuffles to, which Spark
    doesn't merge by size, and to more once they would hold over ``BARS_EACH`` bars each.
    """
    shuffled = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = series.slices(clean, BARS_EACH, least=shuffled)
    s = series.forward_fill(clean.repartition(slices, "symbol"), "close", "close_filled")
    s = series.pct_change(s, "close_filled", "ret")
    s = ewm_volatility(s, "ret", span=span, out="vol")
    s = triple_barrier_labels(s, "ret", "vol", t=t, devs=devs)
    s = series.moving_averages(s, "close", (20, 50))
    s = ema(s, "close_filled", span=20, out="ema_20")
    s = series.rolling_volatility(s, "close", 20)
    s = series.strength_index(s, "ret", 14)
    s = series.momentum(s, "close", 10)
    return s


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where none of ``columns`` is NULL (applied after all windows, so
    warm-up rows are computed on the full history before being dropped)."""
    return df.na.drop(how="any", subset=columns)


def price_features(clean: DataFrame, t: int = 10, devs: float = 2.5, span: int = 20) -> DataFrame:
    """The labelled feature table: complete rows only.  On a gap-free series
    of n rows this keeps positions 49 to n - 12 (n - 60 rows)."""
    full = price_series(clean, t=t, devs=devs, span=span)
    return complete_rows(full.select(*FEATURE_COLUMNS), FEATURE_COLUMNS[2:])


def latest_complete_bars(series: DataFrame) -> DataFrame:
    """Each symbol's newest bar with all prices, volume and indicators.  It needs no
    label: the rows that would decide it lie ahead."""
    values = [*CLEAN_BAR_COLUMNS[2:], *INDICATORS]
    newest = F.max_by(F.struct("date", *values), F.col("date")).alias("bar")
    return (complete_rows(series.select("symbol", "date", *values), values)
            .groupBy("symbol").agg(newest).select("symbol", "bar.*"))


def label_balance(features: DataFrame) -> DataFrame:
    """Per symbol: row count, rows per label and the share of up labels."""
    label = F.col("label")
    return (features.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(label == -1).alias("down"),
                 F.count_if(label == 0).alias("flat"),
                 F.count_if(label == 1).alias("up"))
            .withColumn("up_share", F.col("up") / F.col("rows")))
