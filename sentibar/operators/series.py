"""Per-symbol daily series operators.

A series is one key's rows ordered by date; positions count rows, not
calendar days.  All operators here are window expressions over
``partitionBy(keys).orderBy(date)``, so a chain of them plans as one
exchange on the keys and one sort.  Each key's history is bounded by the
calendar span (one row per trading day), which keeps every window partition
small no matter how many symbols the table holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SYMBOL = ("symbol",)


def slices(rows: DataFrame, rows_each: int, least: int | None = None) -> int:
    """How many partitions hold ``rows`` at about ``rows_each`` each, so that a task's
    memory stays the same however long the table is; ``least`` is the session's
    parallelism by default.  Counts the rows."""
    least = least or rows.sparkSession.sparkContext.defaultParallelism
    return max(least, -(-rows.count() // rows_each))


def series_window(keys: Sequence[str] = SYMBOL, order: str = "date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(keys: Sequence[str], rows: int, order: str = "date") -> WindowSpec:
    """Frame of this row and the ``rows - 1`` rows before it."""
    return series_window(keys, order).rowsBetween(-(rows - 1), 0)


def running(keys: Sequence[str], order: str = "date") -> WindowSpec:
    """Frame from the first row of the series up to this row."""
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def forward_fill_expr(col: str, keys: Sequence[str] = SYMBOL) -> Column:
    """Last non-NULL value at or before this row; leading gaps stay NULL."""
    return F.last(F.col(col), ignorenulls=True).over(running(keys))


def pct_change_expr(col: str, keys: Sequence[str] = SYMBOL) -> Column:
    """``x[i] / x[i-1] - 1``; NULL on the first row, on NULLs and on a zero divisor."""
    prev = F.lag(F.col(col), 1).over(series_window(keys))
    return F.try_divide(F.col(col), prev) - F.lit(1.0)


def full_window_mean(col: str, rows: int, keys: Sequence[str] = SYMBOL) -> Column:
    """Mean over this row and the ``rows - 1`` before it; NULL unless all
    ``rows`` rows exist with non-NULL values."""
    frame = trailing(keys, rows)
    return F.when(F.count(F.col(col)).over(frame) == rows, F.avg(F.col(col)).over(frame))


def full_window_stddev(col: str, rows: int, keys: Sequence[str] = SYMBOL) -> Column:
    """Sample standard deviation over a full trailing window of ``rows`` rows."""
    frame = trailing(keys, rows)
    return F.when(F.count(F.col(col)).over(frame) == rows,
                  F.stddev_samp(F.col(col)).over(frame))


def strength_index_from(m: Column, s: Column) -> Column:
    """``100 - 100 / (1 + m / s)`` from a window mean ``m`` and sample deviation
    ``s`` of returns.  s = 0 gives 100, or NULL when m is 0 too; the pole at
    m / s = -1 gives NULL.  Unbounded by design (not the gain/loss index)."""
    ratio = F.try_divide(m, s)
    return (F.when(m.isNull() | s.isNull(), F.lit(None).cast("double"))
            .when(s == 0, F.when(m != 0, F.lit(100.0)))
            .when(ratio == -1, F.lit(None).cast("double"))
            .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ratio)))


def momentum_expr(col: str, lag: int = 10, keys: Sequence[str] = SYMBOL) -> Column:
    """``x[i] - x[i - lag]`` on raw values; NULL when either is NULL or missing."""
    return F.col(col) - F.lag(F.col(col), lag).over(series_window(keys))


def forward_fill(df: DataFrame, col: str = "close", out: str = "close_filled",
                 keys: Sequence[str] = SYMBOL) -> DataFrame:
    return df.withColumn(out, forward_fill_expr(col, keys))


def pct_change(df: DataFrame, col: str = "close_filled", out: str = "ret",
               keys: Sequence[str] = SYMBOL) -> DataFrame:
    return df.withColumn(out, pct_change_expr(col, keys))


def moving_averages(df: DataFrame, col: str = "close", windows: Sequence[int] = (20, 50),
                    keys: Sequence[str] = SYMBOL) -> DataFrame:
    return df.withColumns({f"sma_{k}": full_window_mean(col, k, keys) for k in windows})


def rolling_volatility(df: DataFrame, col: str = "close", rows: int = 20,
                       keys: Sequence[str] = SYMBOL) -> DataFrame:
    return df.withColumn(f"volatility_{rows}", full_window_stddev(col, rows, keys))


def strength_index(df: DataFrame, ret_col: str = "ret", rows: int = 14,
                   keys: Sequence[str] = SYMBOL) -> DataFrame:
    """The strength index over the last ``rows`` returns (all present, else NULL)."""
    staged = df.withColumns({"_si_m": full_window_mean(ret_col, rows, keys),
                             "_si_s": full_window_stddev(ret_col, rows, keys)})
    return (staged.withColumn("rsi", strength_index_from(F.col("_si_m"), F.col("_si_s")))
            .drop("_si_m", "_si_s"))


def momentum(df: DataFrame, col: str = "close", lag: int = 10,
             keys: Sequence[str] = SYMBOL) -> DataFrame:
    return df.withColumn(f"momentum_{lag}", momentum_expr(col, lag, keys))
