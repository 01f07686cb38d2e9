"""Barrier labels: did the next ``t`` rows' cumulative return hit a barrier?

For row ``i`` the partial sums ``S_k = r_i + ... + r_(i+k)``, ``k = 0..t-1``,
start with the return *into* row ``i`` and add simple returns in row order
(no compounding).  The label is 1 if any ``S_k >= upper`` (checked over the
whole window first, so it wins even when the lower barrier was touched
earlier), else -1 if any ``S_k <= lower``, else 0.  Only rows with at least
``t + 1`` rows after them are labelled; a NULL partial sum or barrier gives
NULL.  A window frame holds the returns ahead of each row and one pass over them
adds them up, so the plan is the same for any ``t``.

Labels look ``t - 1`` rows ahead and include the day's own return, so a
model trained on them must treat the last training rows as overlapping the
test period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentibar.operators.series import SYMBOL, series_window


def with_barrier_label(df: DataFrame, ret_col: str, t: int, upper: Column, lower: Column,
                       out: str = "label", keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Add the barrier label from returns and (per-row) barrier columns."""
    if t < 1:
        raise ValueError("look-ahead t must be at least 1")
    w = series_window(keys)
    staged = df.withColumns({
        "_bl_ahead": F.collect_list(ret_col).over(w.rowsBetween(0, t - 1)),  # without NULLs
        "_bl_more": F.lead(F.lit(1), t + 1).over(w)})

    def add(state: Column, ret: Column) -> Column:
        total = state.total + ret
        return F.struct(total.alias("total"), (state.rose | (total >= upper)).alias("rose"),
                        (state.fell | (total <= lower)).alias("fell"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(False).alias("rose"), F.lit(False).alias("fell"))
    hit = F.aggregate("_bl_ahead", start, add,
                      lambda state: F.when(state.rose, 1).when(state.fell, -1).otherwise(0))
    defined = (F.col("_bl_more").isNotNull() & (F.size("_bl_ahead") == t)
               & upper.isNotNull() & lower.isNotNull())
    return staged.withColumn(out, F.when(defined, hit).cast("int")).drop("_bl_ahead", "_bl_more")


def triple_barrier_labels(df: DataFrame, ret_col: str = "ret", vol_col: str = "vol",
                          t: int = 10, devs: float = 2.5, keys: Sequence[str] = SYMBOL,
                          out: str = "label") -> DataFrame:
    """Labels with volatility-scaled barriers ``+-devs * vol_i``."""
    vol = F.col(vol_col)
    upper = F.lit(float(devs)) * vol
    lower = -F.lit(float(devs)) * vol
    return with_barrier_label(df, ret_col, t, upper, lower, out, keys)


def fixed_barrier_labels(df: DataFrame, ret_col: str = "ret", t: int = 3,
                         upper: float = 0.15, lower: float = -0.05,
                         keys: Sequence[str] = SYMBOL, out: str = "label") -> DataFrame:
    """Labels with constant barriers; ``lower`` is signed."""
    return with_barrier_label(df, ret_col, t, F.lit(float(upper)), F.lit(float(lower)),
                              out, keys)
