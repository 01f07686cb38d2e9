"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

LANDED = ["bars", "news_pages", "news_feed", "article_scores", "model_signals", "override_grid"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _map_text(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(sorted((k, int(x)) for k, x in v))
    return v


def mismatches(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9,
               abs_tol: float = 1e-9, maps: tuple[str, ...] = ()) -> list[str]:
    """Rows that differ between a Spark DataFrame and the expected frame."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    expected = expected.copy()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date" and field.name in expected.columns:
            conv = pd.to_datetime(expected[field.name])
            expected[field.name] = [None if pd.isna(v) else v.date() for v in conv]
    problems = []
    if sorted(cols) != sorted(expected.columns):
        return [f"columns differ: {cols} vs {list(expected.columns)}"]
    expected = expected[cols]
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")

    def rows(df):
        out = {}
        for rec in df.to_dict("records"):
            k = tuple(_norm(rec[c]) for c in key)
            out.setdefault(k, []).append(rec)
        return out

    g, e = rows(got), rows(expected)
    for k in set(g) | set(e):
        if k not in g or k not in e:
            problems.append(f"key {k} only on {'spark' if k in g else 'duckdb'} side")
            continue
        a, b = g[k][0], e[k][0]
        for c in cols:
            x, y = _norm(a[c]), _norm(b[c])
            if c in maps:
                x, y = _map_text(x), _map_text(y)
            if isinstance(x, pd.Timestamp) or isinstance(y, pd.Timestamp):
                x = pd.Timestamp(x) if x is not None else None
                y = pd.Timestamp(y) if y is not None else None
                if x is not None and x.tzinfo is not None:
                    x = x.tz_convert(None)
                if y is not None and y.tzinfo is not None:
                    y = y.tz_convert(None)
            if hasattr(x, "__len__") and hasattr(y, "__len__") and not isinstance(x, (str, bytes)) \
                    and not isinstance(x, (dict, tuple)):
                xs, ys = list(x), list(y)
                ok = len(xs) == len(ys) and all(
                    (a is None and b is None) or (a is not None and b is not None
                                                  and math.isclose(float(a), float(b),
                                                                   rel_tol=rel, abs_tol=abs_tol))
                    for a, b in zip(xs, ys))
            elif isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if math.isinf(x) or math.isinf(float(y)):
                    ok = x == float(y)
                else:
                    ok = math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol)
            elif hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                ok = str(x)[:10] == str(y)[:10] if len(str(x)) == 10 or len(str(y)) == 10 \
                    else pd.Timestamp(x) == pd.Timestamp(y)
            else:
                ok = x == y
            if not ok:
                problems.append(f"key {k} column {c}: spark={x!r} duckdb={y!r}")
        if len(problems) > 20:
            break
    return problems
