"""Fingerprints of documents from the words around common words.

A spot is a common word (an anchor) with the next content words after it.
Running text has many anchors, lists and navigation few, so the set of a
document's spots describes its prose.  Two documents are compared by the
Jaccard likeness of their spot sets.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibar.llm.tables import keep, landed

#: Frequent words of English, German, French and Spanish prose.
ANCHORS = (
    "a an and are as at be by for from he in is it of on or that the this to was with "
    "das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du elle en est et il la le les par pas pour que qui sur un une "
    "como con del el es las lo los no para por se su y"
).split()
_SPOT = "§"  # marks an anchor; normalised text holds only letters, digits and blanks


def spots(text: Column, anchors: list[str] = ANCHORS, chain: int = 2) -> Column:
    """Sorted distinct spots of a text as 32-bit numbers in hexadecimal.

    A spot is the chain of the ``chain`` content words that follow an anchor.
    Texts without a full chain take each pair of neighbouring words instead,
    or else their only word; texts without words are one spot themselves.  NULL
    and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    marked = F.regexp_replace(words, rf"(?<![^ ])(?:{'|'.join(anchors)})(?![^ ])", _SPOT)
    blank = f"[{_SPOT} ]"
    more = f"{blank}++[^{_SPOT} ]++" * (chain - 1)
    # Only the last of several anchors in a row is followed by a content word, and all
    # have the same chain; starting at each would take quadratic time.
    chains = F.regexp_extract_all(marked, F.lit(f"{_SPOT} (?=([^{_SPOT} ]++{more}))"), F.lit(1))
    pairs = F.regexp_extract_all(words, F.lit(r"(?<![^ ])(?=([^ ]++ [^ ]++))"), F.lit(1))
    found = F.when(F.length(text) == 0, F.array().cast("array<string>")).when(
        F.regexp_like(marked, F.lit(f"{_SPOT} [^{_SPOT} ]++{more}")), chains).when(
        F.contains(words, F.lit(" ")), pairs).otherwise(
        F.array(F.when(words == "", text).otherwise(words)))
    # Anchors inside a chain are passed over, so they don't count.
    return F.array_sort(F.array_distinct(F.transform(found, lambda s: F.lpad(F.hex(F.pmod(
        F.xxhash64(F.translate(s, _SPOT + " ", "")), F.lit(1 << 32))), 8, "0"))))


def fingerprint(spot_set: Column) -> Column:
    """The spot set as one string, eight characters a spot."""
    return F.array_join(spot_set, "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two spot sets; 1 for two empty ones.

    Sets whose sizes alone keep them below ``at_least`` are not compared and
    give 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when(small < at_least * large, 0.0)
            .otherwise(common / (small + large - common)))


def similar_documents(documents: DataFrame, at_least: float = 0.8) -> DataFrame:
    """Pairs ``doc_id, other_id, likeness`` of different spot sets that are alike,
    between the smallest ids of documents with equal sets.

    Sets are partitioned by length so that alike sets lie in the same or in
    neighbouring partitions.  There, two sets meet only over one of the rarest
    spots of each: alike sets must share one of their first few.
    """
    sets = documents.select("doc_id", spots(F.col("text")).alias("spots")).where(F.size("spots") > 0)
    sets = keep(sets.groupBy("spots").agg(F.min("doc_id").alias("doc_id"))
                .withColumn("part", F.floor(F.log(F.size("spots")) / -math.log(at_least))), "spot_sets")
    each = sets.select("doc_id", "part", F.size("spots").alias("n"), F.explode("spots").alias("spot"))
    counts = each.groupBy("spot").agg(F.count("*").alias("times"))
    rarest = F.row_number().over(Window.partitionBy("doc_id").orderBy("times", "spot"))
    first = (each.join(counts, "spot").withColumn("place", rarest)
             .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * at_least - 1e-9) + 1)
             .select("doc_id", "part", "spot", "n"))
    other = (first.withColumn("part", F.explode(F.array("part", F.col("part") - 1)))
             .select("part", "spot", F.col("doc_id").alias("other_id"), F.col("n").alias("m")))
    met = (first.join(other, ["part", "spot"])
           .where((F.col("m") >= F.col("n") * at_least) & (F.col("n") >= F.col("m") * at_least)
                  & (F.col("doc_id") != F.col("other_id")))
           .select(F.least("doc_id", "other_id").alias("doc_id"),
                   F.greatest("doc_id", "other_id").alias("other_id")).distinct())
    a = sets.select("doc_id", F.col("spots").alias("a"))
    b = sets.select(F.col("doc_id").alias("other_id"), F.col("spots").alias("b"))
    return (met.join(a, "doc_id").join(b, "other_id")
            .select("doc_id", "other_id", likeness(F.col("a"), F.col("b"), at_least).alias("likeness"))
            .where(F.col("likeness") >= at_least))


def with_next(documents: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``doc_id, text`` and ``columns`` of each document and, as ``next_...``, of the one
    with the next smaller id (after the smallest: the largest).

    Ids are cut into ranges by their quantiles, several for each shuffle
    partition, and every range borrows the first document of the next one:
    texts move once and no task holds more than its ranges.
    """
    spark = documents.sparkSession
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.select(F.col("doc_id").cast("double").alias("id"))
    cuts = sorted(set(ids.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    rows = documents.select("doc_id", "text", F.col("doc_id").cast("double").alias("id"))
    if cuts:
        rows = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="id",
                          outputCol="range").transform(rows)
        # Windows normalise floating keys first, which would move all texts again.
        rows = rows.withColumn("range", F.col("range").cast("int"))
    else:
        rows = rows.withColumn("range", F.lit(0))
    by_range = Window.orderBy("range")
    ends = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = (rows.groupBy("range").agg(F.max("doc_id").alias("doc_id"))
              .select("doc_id", F.coalesce(F.lead("range").over(by_range), F.min("range").over(ends))
                      .alias("lent")))
    both = F.when(F.col("lent").isNull(), F.array(F.struct(F.col("range"), F.lit(False).alias("borrowed")))
                  ).otherwise(F.array(F.struct(F.col("range"), F.lit(False).alias("borrowed")),
                                      F.struct(F.col("lent").alias("range"), F.lit(True).alias("borrowed"))))
    order = Window.partitionBy("range").orderBy("borrowed", F.desc("doc_id"))
    placed = (rows.join(F.broadcast(firsts), "doc_id", "left")  # a row for each range
              .select("doc_id", "text", F.inline(both)).repartition("range").withColumns(columns))
    return (placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in ("text", *columns)})
            .where("not borrowed").drop("range", "borrowed"))


def edited_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How fingerprints react to edits: every document is compared with a copy whose
    second half is replaced by the start of the next document, and with that
    next document itself."""
    rows = with_next(landed(spark, folder, "documents").withColumn("text", F.coalesce("text", F.lit(""))),
                     {"spots": spots(F.col("text"))})
    n = F.length("text")
    half = F.floor(n / 2)
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = (rows.select("doc_id", n.cast("long").alias("n_chars"), "spots", "next_spots",
                        edited.alias("edited"))
            .select("*", spots(F.col("edited")).alias("edited_spots")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("spots")).alias("fingerprint"),
        fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
