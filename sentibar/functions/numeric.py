"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; other values pass through.

    Spark orders NaN above every number and ``last(ignorenulls)`` keeps it, so
    missing prices must be NULL before any window or comparison sees them.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves to even, as NumPy does:
    scale by 10**places, round to the nearest integer (ties to even), unscale."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def is_finite(col: Column | str) -> Column:
    """True for a finite double, false for NaN and +-Infinity, NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
