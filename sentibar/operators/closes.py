"""News counted from the first market close after it appeared.

An article read after a day's close can only be traded at the next one.  The days
between two closes of a symbol are listed with the later close, so an article finds
its trading day by an equi-join on symbol and calendar day: the list is bounded by
the calendar, and articles are neither sorted nor gathered by symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentibar.functions.dates import closing_day


def days_until_close(clean: DataFrame) -> DataFrame:
    """``symbol, day, trading_day``: for each calendar day after a symbol's first bar the
    date of its next bar, that day included; none after the last bar."""
    before = F.lag("date").over(Window.partitionBy("symbol").orderBy("date"))
    bars = clean.select("symbol", "date", before.alias("before")).where("before is not null")
    return bars.select("symbol", F.explode(F.sequence(F.date_add("before", 1), "date")).alias("day"),
                       F.col("date").alias("trading_day"))


def on_trading_days(articles: DataFrame, clean: DataFrame, instant: Column) -> DataFrame:
    """``articles`` with ``date`` set to the first trading day of their symbol that closes
    at or after ``instant``.

    Articles without an instant leave, as do those up to the first close, which may be
    older than the history, and those after the last.  ``clean`` has one row for each
    symbol and trading day.
    """
    dated = articles.drop("date").withColumn("day", closing_day(instant))
    return (dated.join(days_until_close(clean), ["symbol", "day"])
            .withColumnRenamed("trading_day", "date").drop("day"))
