"""Grouping near copies of documents by MinHash, confirmed on their full word sets.

A document is its set of word shingles.  One hash of every shingle fills a
sketch (one-permutation hashing); empty bins borrow from filled ones in an
order fixed for each bin.  Sketches are cut into bands, and documents that
share a band meet in a bucket.  Within a bucket all are compared with one
centre instead of with each other; documents that it doesn't link find others
by the shingles in which both differ from it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibar.llm.tables import keep, landed

#: Sets with a likeness of 0.8 share none of the bands once in 8 million times.
BANDS, ROWS = 40, 5
_BINS = BANDS * ROWS
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of runs of ``words`` words.  A to Z count as
    lower case; words end at ASCII white space.  With fewer words, all are one
    shingle; without any, the set is empty."""
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    runs = hashes[:len(hashes) - size + 1].copy()
    for k in range(1, size):
        runs = runs * _MIX + hashes[k:len(hashes) - size + 1 + k]
    return np.unique(_mixed(runs + np.uint64(size)))


@lru_cache(maxsize=1)
def _orders() -> tuple[np.ndarray, np.ndarray]:
    """For every bin, the order in which it looks for a filled one; band weights."""
    rng = np.random.default_rng(20)
    orders = np.argsort(rng.random((_BINS, _BINS)), axis=1)
    return orders, rng.integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the sketch of a non-empty set."""
    orders, weights = _orders()
    bins = ((shingles >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # hashes are sorted, so bins are too
    sketch, filled = np.zeros(_BINS, np.uint64), np.zeros(_BINS, bool)
    sketch[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        looked = orders[empty]
        sketch[empty] = sketch[looked[np.arange(len(empty)), filled[looked].argmax(1)]]
    keys = (sketch.reshape(BANDS, ROWS) * weights).sum(1, dtype=np.uint64)
    return _mixed(keys + np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX).view(np.int64)


def _sketches(text: Column, words: int) -> Column:
    @F.arrow_udf("struct<n:long,digest:binary,bands:array<long>>")
    def made(texts: pa.Array) -> pa.Array:
        sizes, digests, bands = [], [], []
        for text in texts:
            shingles = shingle_hashes(text.as_py(), words)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            bands.append(band_keys(shingles) if len(shingles) else [])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["n", "digest", "bands"])

    return made(text)


def _shingles(text: Column, words: int) -> Column:
    @F.arrow_udf("array<long>")
    def made(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_hashes(t.as_py(), words).view(np.int64) for t in texts],
                        pa.list_(pa.int64()))

    return made(text)


def components(links: DataFrame) -> DataFrame:
    """``id, label`` for the ends of ``links`` (``a, b``): the smallest id that can be
    reached.  Labels spread over links and are then replaced by their own
    labels, so long chains need few rounds; every round is a written table."""
    both = keep(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    labels = keep(both.groupBy(F.col("a").alias("id"))
                  .agg(F.least("id", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("label").alias("near")))
        spread = labels.join(near, "id").select("id", F.col("label").alias("old"),
                                                F.least("label", "near").alias("via"))
        jump = labels.select(F.col("id").alias("via"), F.col("label").alias("far"))
        labels = keep(spread.join(jump, "via").select(
            "id", "old", F.least("via", "far").alias("label")), "labels")
        if labels.where("label < old").isEmpty():
            return labels.select("id", "label")
        labels = labels.select("id", "label")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` with ``linked``, whether their full sets are alike."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return (pairs.join(a, "a").join(b, "b")
            .select("a", "b", (100 * common >= percent * union).alias("linked")))


def _pairs_beside_centres(stars: DataFrame, sets: DataFrame, labels: DataFrame,
                          percent: int) -> DataFrame:
    """Pairs ``a, b`` of different labels that may be linked though their centre links
    at most one of them; ``stars`` has each centre ``a`` with its members ``b``.

    Sets of sizes m and n are linked when they differ in at most
    ``(m + n) * share`` shingles.  So if a set is too far from the centre, any
    set linked to it differs from the centre in some of the same shingles, and
    the two sizes say in how many.  Each set therefore files only the rarest of
    its differences, as many as a linked set cannot all lack.  Copies with
    edits of their own don't meet, however many they are.
    """
    share = (100 - percent) / (100 + percent) + 1e-12
    label = lambda key: labels.select(F.col("id").alias(key), F.col("label").alias(f"label_{key}"))
    members = (stars.join(label("a"), "a", "left").join(label("b"), "b", "left")
               .select(F.col("a").alias("centre"), F.col("b").alias("id"),
                       F.coalesce("label_b", "b").alias("label"),
                       (F.coalesce("label_b", "b") != F.coalesce("label_a", "a")).alias("apart")))
    unsettled = (members.groupBy("centre").agg(F.max("apart").alias("any"), F.count("*").alias("n"))
                 .where("any and n > 1").select("centre"))
    around = sets.select(F.col("id").alias("centre"), F.col("shingles").alias("core"))
    differing = F.concat(F.array_except("shingles", "core"), F.array_except("core", "shingles"))
    filed = (members.join(unsettled, "centre").join(around, "centre").join(sets, "id")
             .select("centre", "id", "label", "apart", F.size("shingles").alias("n"),
                     F.size("core").alias("m"), differing.alias("differing"))
             .select("*", F.size("differing").alias("d"), F.explode("differing").alias("shingle"))
             .drop("differing"))
    filed = keep(filed, "differences")
    counts = filed.where("apart").groupBy("centre", "shingle").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy("centre", "id").orderBy("holders", "shingle")
    placed = (filed.join(counts, ["centre", "shingle"], "left")
              .withColumn("holders", F.coalesce("holders", F.lit(0)))
              .withColumn("place", F.row_number().over(rarest)).where("holders > 0"))
    # At least so many differences are shared with a linked set: by one that is
    # apart from the centre, and by any that is linked to one apart.
    apart_shares = (F.col("d") - share * (F.col("n") + F.col("m"))) / 2
    other_shares = (F.col("d") + share * (F.col("m") - F.col("n"))) / 2
    files = lambda shares: F.col("place") <= F.col("d") - F.greatest(F.ceil(shares - 1e-6), F.lit(1)) + 1
    placed = keep(placed.withColumn("asks", F.col("apart") & files(apart_shares))
                  .withColumn("answers", files(other_shares)).where("asks or answers"),
                  "rare_differences")
    x, y = placed.where("asks").alias("x"), placed.where("answers").alias("y")
    left = F.least(F.col("x.d") - F.col("x.place"), F.col("y.d") - F.col("y.place")) + 1
    needed = F.col("x.d") + F.col("y.d") - share * (F.col("x.n") + F.col("y.n"))
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("centre", "shingle")]
    return (x.join(y, [*same, F.col("x.label") != F.col("y.label"), 2 * left >= needed - 1e-6])
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
            .distinct())


def group_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked when their shingle sets have at least ``percent`` per
    cent of their union in common; ``component_id`` is the smallest id reachable
    over links.  Documents without words have an empty set and no link.  Equal
    sets are represented by their smallest id from the start, so copies, however
    many, cost no comparison.
    """
    texts = documents.select("doc_id", "text")
    found = keep(texts.select("doc_id", _sketches(F.col("text"), words).alias("s"))
                 .select("doc_id", "s.*"), "sketches")
    unique = (found.where("n > 0").groupBy("digest")
              .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")))
    placed = unique.select("id", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = keep(placed.join(shared, "bucket"), "bucket_members")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = keep(texts.join(wanted, "doc_id", "left_semi")
                .select(F.col("doc_id").alias("id"), _shingles(F.col("text"), words).alias("shingles")),
                "shingle_sets")

    # The document that meets most others is likeliest the one they were copied from.
    fame = members.groupBy("id").agg(F.sum("size").alias("fame"))
    centres = (members.join(fame, "id").groupBy("bucket")
               .agg(F.max_by("id", F.struct("fame", "id")).alias("centre")))
    stars = keep(members.join(centres, "bucket").where("id != centre")
                 .select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), "stars")
    links = keep(_compared(stars, sets, percent).where("linked").select("a", "b"), "star_links")
    labels = components(links)

    others = _pairs_beside_centres(stars, sets, labels, percent)
    more = keep(_compared(others, sets, percent).where("linked").select("a", "b"), "other_links")
    if not more.isEmpty():
        labels = components(links.unionAll(more))

    groups = unique.select("digest", "id").join(labels, "id", "left").select(
        "digest", F.coalesce("label", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (found.join(groups, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))


def without_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document, that of the smallest id, of each group."""
    kept = group_copies(documents, words, percent).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose pairs of neighbouring words agree by 80 per cent."""
    return group_copies(landed(spark, folder, "documents"), words=2)
