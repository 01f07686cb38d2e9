"""Missing trading days in daily price series.

Which days were traded isn't given: a date counts as a market day when at least half
of the symbols listed on it have a bar.  The calendar is worked out from counts per
date, so no symbol is ever compared with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentibar.operators.series import series_window


def _with_ends(clean: DataFrame) -> DataFrame:
    """``symbol, date`` of every bar, and whether it is its symbol's ``first`` or ``last``."""
    by_date = series_window(["symbol"])
    return clean.select("symbol", "date",
                        F.lag("date").over(by_date).isNull().alias("first"),
                        F.lead("date").over(by_date).isNull().alias("last"))


def market_calendar(bars: DataFrame) -> DataFrame:
    """Every date with a bar: whether it is a ``market`` day, how many market days there
    were up to it (``number``), and the nearest market day before and after it.

    ``bars`` tells each symbol's ``first`` and ``last`` bar.  One row per date is left
    when the dates are put in order, however many symbols there are.
    """
    days = bars.groupBy("date").agg(F.count(F.lit(1)).alias("bars"),
                                    F.count_if("first").alias("begun"),
                                    F.count_if("last").alias("ended"))
    order = Window.orderBy("date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    listed = F.sum("begun").over(so_far) - F.coalesce(F.sum("ended").over(before), F.lit(0))
    days = days.select("date", (2 * F.col("bars") >= listed).alias("market"))
    market_day = F.when(F.col("market"), F.col("date"))
    return days.select("date", "market", F.count(market_day).over(so_far).alias("number"),
                       F.max(market_day).over(before).alias("market_day_before"),
                       F.min(market_day).over(after).alias("market_day_after"))


def missing_bars(clean: DataFrame) -> DataFrame:
    """One row per symbol and unbroken run of market days without a bar, between the
    symbol's first and last bars: ``first_missing, last_missing, days``.

    A bar on any other date, such as a holiday, doesn't end a run.  ``clean`` has one
    row per symbol and date; bars without prices aren't missing.
    """
    by_date = series_window(["symbol"])
    bars = _with_ends(clean)
    known = bars.join(market_calendar(bars), "date").where("market or first or last")
    runs = known.select(
        "symbol", F.lag("market_day_after").over(by_date).alias("first_missing"),
        F.col("market_day_before").alias("last_missing"),
        (F.col("number") - F.col("market").cast("int") - F.lag("number").over(by_date)).alias("days"))
    return runs.where("days > 0")
