"""Mixing sources of documents to target weights.

The corpus is treated as equal blocks of words.  Blocks are dealt to sources,
and within a source to shards of its documents, by highest quotients (the
Sainte-Lague method), which gives whole numbers of blocks whose sum is exact.
Each shard then takes its quota as a run of blocks from a seeded start, over
documents in seeded order; a quota above the shard's size takes all of it
again.  Only counts move between tasks: one row per document with its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from sentibar.llm.tables import keep, landed

#: Words are runs of anything but space and the five ASCII control blanks.
WORD = r"[^\x20\x09-\x0D]+"


def targets(totals: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``.

    Sources share the sum of all sizes by weight; none gets more than
    ``max_repeats`` times its size, and what it can't take is shared again by
    weight.  That is ``min(cap, level * weight)`` for one common level, found
    by taking the sources in the order in which they reach their caps.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("_cap") / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    rows = (totals.withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("_level", left / F.sum("weight").over(after))
            .withColumn("_free", F.col("_level") <= F.col("_cap") / F.col("weight")))
    level = F.max(F.when(F.col("_free"), F.col("_level"))).over(everything)
    return (rows.withColumn("target", F.least("_cap", F.coalesce(level * F.col("weight"), "_cap")))
            .withColumn("capped", F.col("target") >= F.col("_cap"))
            .drop("_cap", "_level", "_free"))


def apportion(df: DataFrame, weight: str, seats: Column, within: list[str], tie: str,
              out: str) -> DataFrame:
    """Deal ``seats`` to the rows of each group ``within`` by highest quotients
    ``weight / (2 k - 1)`` for a row's k-th seat; equal quotients go to the smaller
    number in ``tie``.

    Rounding each row's exact share is a state that dealing passes through, up
    to a few seats; only quotients near it are listed and ranked, about four a
    row, however many seats there are.
    """
    group = Window.partitionBy(*within)
    w, total = F.col(weight).cast("double"), F.sum(F.col(weight).cast("double")).over(group)
    rows = (df.withColumn("_share", F.coalesce(F.try_divide(w, total), F.lit(0.0)))
            .withColumn("_seats", F.when(total > 0, seats).otherwise(0))
            .withColumn("_base", F.floor(F.col("_share") * F.col("_seats") + 0.5))
            .withColumn("_missing", F.col("_seats") - F.sum("_base").over(group))
            .withColumn("_near", F.ceil(F.col("_share") * F.count("*").over(group) / 2) + 2))
    k, add = F.col("_k"), F.col("_missing") > 0
    seat = F.when(add, F.col("_base") + k).otherwise(F.col("_base") - k + 1)
    quotient = F.when(seat >= 1, w / (2 * seat - 1))
    listed = (rows.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_near").cast("int"))))
              .withColumn("_rank", F.when(quotient.isNotNull(), F.when(add, -quotient)
                                          .otherwise(quotient))))
    order = Window.partitionBy(*within).orderBy(
        F.col("_rank").asc_nulls_last(), F.when(add, F.col(tie)).otherwise(-F.col(tie)), "_k")
    changed = F.sum(F.when((F.col("_turn") <= F.abs("_missing")) & F.col("_rank").isNotNull(), 1)
                    .otherwise(0))
    keys = [c for c in rows.columns if not c.startswith("_") or c in within]
    return (listed.withColumn("_turn", F.row_number().over(order))
            .groupBy(*keys, "_base", "_missing").agg(changed.alias("_changed"))
            .withColumn(out, F.col("_base") + F.signum("_missing") * F.col("_changed"))
            .withColumn(out, F.col(out).cast("long"))
            .drop("_base", "_missing", "_changed"))


def _placed(documents: DataFrame, weights: tuple[int, ...], block_words: int, shards: int,
            max_repeats: int, seed: int) -> DataFrame:
    """Documents with their size, their source's figures and their shard of it."""
    sizes = keep(documents.select("doc_id", "source", F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "document_sizes")
    by_code = Window.orderBy(F.col("source").asc_nulls_last())
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", F.row_number().over(by_code))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 (F.col("source_no") - 1) % len(weights) + 1)))
    everything = Window.partitionBy()
    blocks = F.round(F.sum("target").over(everything) / block_words)
    share = F.try_divide(F.col("source_size"), F.sum("source_size").over(everything))
    sources = apportion(targets(totals, max_repeats)
                        .withColumn("source_shards", F.greatest(
                            F.lit(1), F.ceil(F.coalesce(share, F.lit(0.0)) * shards))),
                        "target", blocks, [], "source_no", "source_blocks")
    sources = keep(sources, "mix_sources")

    return (sizes.join(sources.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "source_shards")))


def _in_shard(seed: int) -> WindowSpec:
    """The seeded order of a shard's documents."""
    return (Window.partitionBy("source_no", "shard")
            .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id"))


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block_words: int = 64,
        shards: int = 1024, max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Words that the mix takes of each document: ``doc_id, size, source_size,
    target, taken`` and the number ``source_no`` of its source.

    Sources in code point order, NULL last, weigh ``weights`` in turn.
    ``shards`` (over all sources, by size) sets the parallel work and should be
    a few times the cluster's cores.  Texts that are NULL or empty have size 0
    and give nothing.  The same rows, parameters and seed give the same mix.
    """
    placed = _placed(documents, weights, block_words, shards, max_repeats, seed)
    cells = (placed.groupBy("source_no", "shard", "source_blocks", "capped")
             .agg(F.sum("size").alias("shard_size")))
    cells = apportion(cells, "shard_size", F.col("source_blocks"), ["source_no"], "shard", "quota")
    start = F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"),
                   F.greatest(F.lit(1), F.ceil(F.col("shard_size") / block_words))) * block_words
    most = F.col("shard_size") * max_repeats
    cells = (cells.withColumn("words", F.when(F.col("capped"), most).otherwise(
                F.least(most, F.col("quota") * block_words)))
             .withColumn("rounds", F.floor(F.coalesce(F.try_divide("words", "shard_size"), F.lit(0))))
             .withColumn("rest", F.col("words") - F.col("rounds") * F.col("shard_size"))
             .select("source_no", "shard", "shard_size", "rounds", "rest", start.alias("first")))
    cells = keep(cells, "mix_shards")

    end, begin = F.col("end"), F.col("end") - F.col("size")

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least(end, high) - F.greatest(begin, low))

    last = F.col("first") + F.col("rest")  # beyond the shard's end it goes on at the start
    return (placed.withColumn("end", F.sum("size").over(_in_shard(seed)))
            .join(cells, ["source_no", "shard"])
            .withColumn("taken", (F.col("rounds") * F.col("size")
                                  + overlap(F.col("first"), F.least(last, F.col("shard_size")))
                                  + overlap(F.lit(0), last - F.col("shard_size"))).cast("long"))
            .select("doc_id", "size", "source_size", "target", "taken", "source_no"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                    block_words: int = 64, shards: int = 1024, max_repeats: int = 3,
                    seed: int = 17) -> DataFrame:
    """The mixed corpus in the columns of ``documents``: whole documents, each as
    often as ``mix`` takes it.  The parameters are those of ``mix``.

    Where a shard's run of blocks ends inside a document, the document stays with
    the share of it that was taken.  These shares are added up by size and a document
    stays where the sum passes a whole number.  So long documents are as likely to stay
    as short ones, and a source misses its words by less than its longest document.
    """
    taken = keep(mix(documents, weights, block_words, shards, max_repeats, seed)
                 .where("taken > 0"), "mix_words")
    whole = taken.select("doc_id", F.floor(F.col("taken") / F.col("size")).alias("_copies"))
    by_size = Window.partitionBy("source_no").orderBy("size", "doc_id")
    start = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(1 << 20)) / (1 << 20)
    cut = (taken.where("taken % size > 0")
           .withColumn("_sum", F.floor(start + F.sum(F.col("taken") % F.col("size") / F.col("size"))
                                       .over(by_size.rowsBetween(Window.unboundedPreceding, 0))))
           .select("doc_id", (F.col("_sum") - F.lag("_sum", 1, 0).over(by_size)).alias("_copies")))
    copies = (whole.unionByName(cut).groupBy("doc_id").agg(F.sum("_copies").cast("int").alias("_copies"))
              .where("_copies > 0"))
    return (documents.join(copies, "doc_id")
            .withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*documents.columns))


def word_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a corpus takes when its sources, in order of
    name, weigh 1, 2, 3, 1, 2, 3 and so on."""
    return mix(landed(spark, folder, "documents")).drop("source_no")
