"""Keyed change logs: the sink side of the streaming upserts.

A streaming job emits, per micro-batch, the new current value of every key
it touched (Structured Streaming ``update`` mode over a stateful
aggregation).  ``ChangeLog.write`` stores those rows under
``<log>/batch=<id>``, replacing that batch's folder, so a micro-batch that
is replayed after a failure rewrites exactly the same files.  The current
table is the newest row per key across batches, with tombstones
(``_deleted``) removing keys.  ``compact`` writes the current table as a
snapshot; reads start from the newest snapshot and apply only the batches
after it, so read cost follows the table size, not the log length.

A log can be bucketed by a hash of one key column (the symbol): rows land
in ``_bucket=<n>`` folders, and a micro-batch that touched a few symbols
reads back only their buckets, pruned by folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar.plans import storage

DELETED = "_deleted"
BUCKET = "_bucket"
# Batches between snapshots of a change log.
COMPACT_EVERY = 50


class ChangeLog:
    """Upsert log of rows keyed by ``keys`` at folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 bucket_by: str | None = None, buckets: int = 64):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)
        self.bucket_by, self.buckets = bucket_by, buckets

    def bucket_of(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return F.pmod(F.xxhash64(c), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int] | None:
        """Buckets holding ``rows``' keys (at most ``buckets`` values), or
        None for an unbucketed log."""
        if self.bucket_by is None:
            return None
        found = rows.select(self.bucket_of(self.bucket_by).alias("b")).distinct().collect()
        return sorted(r["b"] for r in found)

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.write.mode("overwrite")
        if self.bucket_by is not None:
            # Rebalancing by bucket lets AQE size the write tasks: small
            # buckets share a task and file, large ones are split.
            df = df.withColumn(BUCKET, self.bucket_of(self.bucket_by)).hint("rebalance", BUCKET)
            writer = df.write.mode("overwrite").partitionBy(BUCKET)
        writer.parquet(path)

    def _ids(self, prefix: str) -> list[int]:
        names = storage.list_children(self.spark, self.path)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(prefix))

    def _committed(self, prefix: str, ids: list[int]) -> list[int]:
        return [i for i in ids if storage.is_complete(self.spark, f"{self.path}/{prefix}{i}")]

    def batches(self) -> list[int]:
        return self._committed("batch=", self._ids("batch="))

    def snapshots(self) -> list[int]:
        return self._committed("snapshot=", self._ids("snapshot="))

    def _plan(self, upto: int | None) -> tuple[int | None, list[int]]:
        """The newest committed snapshot at or before ``upto`` and the
        committed batches after it; only those folders are checked, so a
        long log costs one listing, not one check per old batch."""
        base = None
        for snap in reversed(self._ids("snapshot=")):
            if (upto is None or snap <= upto) and self._committed("snapshot=", [snap]):
                base = snap
                break
        later = [b for b in self._ids("batch=")
                 if (upto is None or b <= upto) and (base is None or b > base)]
        return base, self._committed("batch=", later)

    def write(self, rows: DataFrame, batch_id: int, deleted: DataFrame | None = None) -> None:
        """Record new current values (and optional deleted keys) for a batch."""
        out = rows.withColumn(DELETED, F.lit(False))
        if deleted is not None:
            out = out.unionByName(deleted.select(*self.keys).withColumn(DELETED, F.lit(True)),
                                  allowMissingColumns=True)
        if self.bucket_by is not None and out.isEmpty():
            return
        self._save(out, f"{self.path}/batch={int(batch_id)}")

    def _log(self, upto: int | None = None,
             buckets: list[int] | None = None) -> DataFrame | None:
        base, ids = self._plan(upto)
        parts = []
        if base is not None:
            snap = f"{self.path}/snapshot={base}"
            parts.append(self.spark.read.option("basePath", snap).parquet(snap)
                         .withColumn("batch", F.lit(base)))
        if ids:
            parts.append(self.spark.read.option("basePath", self.path).parquet(
                *[f"{self.path}/batch={b}" for b in ids]))
        if not parts:
            return None
        if buckets is not None:
            parts = [p.where(F.col(BUCKET).isin(buckets)) for p in parts]
        log = parts[0]
        for p in parts[1:]:
            log = log.unionByName(p, allowMissingColumns=True)
        return log.drop(BUCKET)

    def current(self, upto: int | None = None, buckets: list[int] | None = None,
                values: Sequence[Column | str] | None = None) -> DataFrame | None:
        """Newest row per key over batches up to ``upto`` (all when None),
        without deleted keys, optionally only in ``buckets``; None when
        nothing was written yet.  ``values`` names what is read beside the keys, so
        that nothing else is shuffled (every column when None)."""
        log = self._log(upto, buckets)
        if log is None:
            return None
        if values is not None:
            log = log.select(*self.keys, "batch", DELETED, *values)
        payload = [c for c in log.columns if c not in self.keys and c != "batch"]
        latest = (log.groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*payload), F.col("batch")).alias("r")))
        out = latest.select(*self.keys, *[F.col(f"r.{c}").alias(c) for c in payload])
        return out.where(~F.col(DELETED)).drop(DELETED)

    def compact(self, upto: int) -> None:
        """Write the current table through batch ``upto`` as a snapshot."""
        current = self.current(upto)
        if current is not None:
            self._save(current.withColumn(DELETED, F.lit(False)),
                       f"{self.path}/snapshot={int(upto)}")

    def maybe_compact(self, batch_id: int, every: int = COMPACT_EVERY) -> None:
        """Snapshot every ``every`` batches, so reads never apply more."""
        if batch_id > 0 and batch_id % every == 0:
            self.compact(batch_id)
