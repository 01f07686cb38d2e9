"""Signal column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def override_signal(prediction: Column | str, score: Column | str,
                    lower: Column | float | None, upper: Column | float | None) -> Column:
    """Force -1 when ``score < lower``, else 1 when ``score > upper``, else keep
    the prediction (NULL stays NULL).  Both comparisons are strict; a NULL
    threshold disables that side."""
    p, s = _c(prediction), _c(score)
    lo = lower if isinstance(lower, Column) else F.lit(lower).cast("double")
    hi = upper if isinstance(upper, Column) else F.lit(upper).cast("double")
    return (F.when(lo.isNotNull() & (s < lo), F.lit(-1))
            .when(hi.isNotNull() & (s > hi), F.lit(1))
            .otherwise(p)).cast("int")


def changed(before: Column | str, after: Column | str) -> Column:
    """True where the two signals differ, comparing NULL as a value."""
    return ~_c(before).eqNullSafe(_c(after))
