"""Daily price bars: landing, checks and simple per-bar views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentibar.functions.numeric import nan_to_null
from sentibar.schemas import PRICE_COLUMNS


def clean_bars(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One clean bar per (symbol, date): the latest delivery wins.

    Rows equal in symbol, date and ``ingested_at`` are identical copies, so
    taking ``max_by(..., ingested_at)`` is deterministic.  NaN prices become
    NULL; nothing is dropped or repaired.  The result does not depend on
    input order.

    The aggregate is partially applied before its shuffle, so repeated
    deliveries collapse map-side even when one bar was delivered very many
    times; per-symbol windows that follow shuffle only the deduplicated bars.
    ``columns`` limits the value columns carried (all by default), so the
    scan reads only those.
    """
    values = list(columns) if columns is not None else [*PRICE_COLUMNS, "volume"]
    src = raw.select("symbol", "date", *values, "ingested_at")
    payload = F.struct(*[F.col(c) for c in values])
    latest = (src.groupBy("symbol", "date")
              .agg(F.max_by(payload, F.col("ingested_at")).alias("bar")))
    return latest.select(
        "symbol", "date",
        *[(nan_to_null(F.col(f"bar.{c}")) if c in PRICE_COLUMNS else F.col(f"bar.{c}")).alias(c)
          for c in values],
    )


# Checks applied to every clean bar, with the reason reported on failure.
def _failed_checks() -> list:
    close, high, low, volume = F.col("close"), F.col("high"), F.col("low"), F.col("volume")
    return [
        F.when(close.isNull(), F.lit("close_missing")),
        F.when(close <= 0, F.lit("close_not_positive")),
        F.when(high.isNotNull() & low.isNotNull() & (high < low), F.lit("high_below_low")),
        F.when(volume.isNull(), F.lit("volume_missing")),
    ]


def bar_quarantine(clean: DataFrame) -> DataFrame:
    """Clean bars that fail a price check, one row per (symbol, date, reason).

    A bar failing several checks yields several rows; passing bars yield none.
    """
    reasons = F.filter(F.array(*_failed_checks()), lambda r: r.isNotNull())
    return (clean.select("symbol", "date", "close", F.explode(reasons).alias("reason"))
            .select("symbol", "date", "reason", "close"))


def latest_bar(clean: DataFrame) -> DataFrame:
    """Each symbol's most recent clean bar (whatever its values) and its bar count."""
    last = F.max(F.struct("date", "close", "volume"))
    return (clean.groupBy("symbol")
            .agg(last.alias("b"), F.count(F.lit(1)).alias("bars_count"))
            .select("symbol", F.col("b.date").alias("date"), F.col("b.close").alias("close"),
                    F.col("b.volume").alias("volume"), "bars_count"))


def bar_direction(clean: DataFrame) -> DataFrame:
    """``down`` when close < open, otherwise ``up`` (NULLs and equal prices are up)."""
    direction = F.when(F.col("close") < F.col("open"), F.lit("down")).otherwise(F.lit("up"))
    return clean.select("symbol", "date", direction.alias("direction"), "volume")
