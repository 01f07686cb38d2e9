"""Exponentially weighted windows without a UDF.

Spark SQL has no exponentially weighted window, but every statistic needed
here reduces to the decayed sum ``S(x)[i] = sum_{j<=i} b**(i-j) * x[j]``.

A single running sum of ``x * b**-i`` overflows on long series, so each
series is cut into blocks of ``K`` rows with ``b**K <= 1e-16``.  Inside a block
``local[i] = b**p * (running sum of x * b**-p)`` with ``p`` the position in the
block; the last ``local`` of every earlier block, folded with weight ``b**K`` for
each block in between, is carried in with weight ``b**(p+1)``.  Old terms are
tiny but not lost: after a long flat stretch they are all that is left.
Everything stays in JVM window expressions: O(n) per
series, spillable, one shuffle by key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentibar.operators.series import SYMBOL, running, series_window

_POS, _BLK, _P = "_ewm_pos", "_ewm_blk", "_ewm_p"


def block_rows(beta: float) -> int:
    """Rows per block so that ``beta ** rows`` is at most 1e-16."""
    if beta <= 0.0:
        return 1
    return max(1, math.ceil(math.log(1e-16) / math.log(beta)))


def _fold(weight: float):
    return lambda total, x: total * F.lit(weight) + x


def with_decayed_sums(df: DataFrame, sums: dict[str, tuple[Column, float]],
                      keys: Sequence[str] = SYMBOL, order: str = "date") -> DataFrame:
    """Add one column per entry of ``sums``: ``name -> (x, beta)`` gives
    ``sum_{j<=i} beta**(i-j) * x[j]`` per series, NULL ``x`` counting as 0."""
    betas = [beta for _, beta in sums.values()]
    k = max(block_rows(b) for b in betas)
    for b in betas:
        if 0.0 < b and (k - 1) * -math.log(b) > 600:
            raise ValueError("decay factors too far apart for one block size")
    # Inputs may hold window expressions themselves, so materialise them first.
    staged = df.withColumns({f"_x_{name}": F.coalesce(x.cast("double"), F.lit(0.0))
                             for name, (x, _) in sums.items()})
    staged = (staged.withColumn(_POS, F.row_number().over(series_window(keys, order)) - 1)
              .withColumn(_BLK, F.floor(F.col(_POS) / k))
              .withColumn(_P, F.col(_POS) - F.col(_BLK) * k))
    in_block = (Window.partitionBy(*keys, _BLK).orderBy(_POS)
                .rowsBetween(Window.unboundedPreceding, 0))
    before = (Window.partitionBy(*keys).orderBy(_BLK, _POS)
              .rowsBetween(Window.unboundedPreceding, -1))
    p = F.col(_P)
    locals_ = {}
    for name, (x, beta) in sums.items():
        x0 = F.col(f"_x_{name}")
        if beta <= 0.0:
            locals_[name] = x0
            continue
        b = F.lit(float(beta))
        locals_[f"_local_{name}"] = F.pow(b, p) * F.sum(x0 * F.pow(b, -p)).over(in_block)
    staged = staged.withColumns({n: c for n, c in locals_.items() if n.startswith("_local_")})
    out = {}
    for name, (x, beta) in sums.items():
        if beta <= 0.0:
            out[name] = locals_[name]
            continue
        local = F.col(f"_local_{name}")
        ends = F.collect_list(F.when(p == k - 1, local)).over(before)  # one per block
        carry = F.aggregate(ends, F.lit(0.0), _fold(beta ** k))
        out[name] = local + carry * F.pow(F.lit(float(beta)), p + 1)
    staged = staged.withColumns(out)
    return staged.drop(_POS, _BLK, _P, *[f"_x_{n}" for n in sums],
                       *[n for n in locals_ if n.startswith("_local_")])


def ewm_volatility(df: DataFrame, ret_col: str = "ret", span: int = 20, out: str = "vol",
                   keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Exponentially weighted, bias-corrected standard deviation of returns.

    Weights ``b**(i-j)`` use row positions, so NULL returns still age the
    weights but add nothing.  With W = sum w, Q = sum w**2:
    ``variance = (W * sum w r**2 - (sum w r)**2) / (W**2 - Q)``, clamped at 0.
    NULL until two non-NULL returns exist.
    """
    if span < 1:
        raise ValueError("span must be at least 1")
    alpha = 2.0 / (span + 1.0)
    beta = 1.0 - alpha
    r = F.col(ret_col)
    present = F.when(r.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    tmp = {"_ew_w": (present, beta), "_ew_q": (present, beta * beta),
           "_ew_a": (r, beta), "_ew_b": (r * r, beta)}
    staged = with_decayed_sums(df, tmp, keys)
    w, q, a, b2 = (F.col(c) for c in tmp)
    variance = F.try_divide(w * b2 - a * a, w * w - q)
    vol = F.when(F.count(r).over(running(keys)) >= 2,
                 F.sqrt(F.greatest(variance, F.lit(0.0))))
    return staged.withColumn(out, vol).drop(*tmp)


def ema(df: DataFrame, col: str = "close_filled", span: int = 20, out: str = "ema_20",
        keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Plain-recursion exponential moving average of a gap-free (forward-filled)
    column: equal to the first non-NULL value there, then
    ``e[i] = a * x[i] + (1 - a) * e[i-1]`` with ``a = 2 / (span + 1)``; NULL before."""
    if span < 1:
        raise ValueError("span must be at least 1")
    alpha = 2.0 / (span + 1.0)
    x = F.col(col)
    first = x.isNotNull() & F.lag(x, 1).over(series_window(keys)).isNull()
    seeded = F.when(first, x / F.lit(alpha)).otherwise(x)
    staged = with_decayed_sums(df, {"_ema_s": (seeded, 1.0 - alpha)}, keys)
    return (staged.withColumn(out, F.when(x.isNotNull(), F.lit(alpha) * F.col("_ema_s")))
            .drop("_ema_s"))
