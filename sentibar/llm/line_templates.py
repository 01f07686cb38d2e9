"""Dropping boilerplate lines by their templates.

Lines are parsed by a tree of fixed depth: first by the number of tokens, then
by the leading tokens.  Within a leaf, tokens that rarely stand at their place
are fields that vary; the others form the line's template.  A template that
recurs in many unrelated documents is boilerplate, and its lines leave.
Copies of a document are related: together they count as one, however many
there are, and are left to the removal of near copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar.llm.tables import keep, landed

_FIELD = "*"
#: Hashes by which copies of a document are told.
SAMPLE = 16


def _lines(documents: DataFrame) -> DataFrame:
    """``doc_id, lines, sample``: hashes ``leaf, line`` of every line, in order, and
    the smallest hashes of three words in a row.  ``leaf`` is NULL for lines
    without a token.  Numbers count as one sign."""
    signs = F.regexp_replace(F.coalesce("text", F.lit("")), "[0-9]+", "0")
    words = F.split(F.trim("signs"), r"\s+")
    runs = F.transform("words", lambda word, i: F.xxhash64(
        word, F.get("words", i + 1), F.get("words", i + 2)))
    rows = documents.select("doc_id", signs.alias("signs")).withColumn("words", words)
    return rows.select("doc_id", F.transform(F.split("signs", "\n"), lambda line: F.struct(
        F.when(F.regexp_like(line, F.lit(r"\S")), F.xxhash64(
            F.regexp_count(line, F.lit(r"\S+")),
            F.regexp_extract(line, r"^\s*+(\S++(?:\s++\S++){0,2})", 1))).alias("leaf"),
        F.xxhash64(F.trim(line)).alias("line"))).alias("lines"),
        F.slice(F.sort_array(F.array_distinct(runs)), 1, SAMPLE).alias("sample"))


def copy_weights(lines: DataFrame) -> DataFrame:
    """``doc_id, weight`` of documents that have copies: one over their number, so
    that weights add up to the number of unrelated documents.

    Copies share at least half of their samples; the median of how many
    documents hold each sampled hash is their number.
    """
    held = lines.select("doc_id", F.size("sample").alias("n"), F.explode("sample").alias("run"))
    shared = held.groupBy("run").agg(F.count("*").alias("docs")).where("docs > 1")
    counts = held.join(shared, "run").groupBy("doc_id").agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list("docs")).alias("counts"))
    # Hashes that no other document has come first in order, and aren't listed.
    at = F.floor((F.col("n") - 1) / 2).cast("int") - (F.col("n") - F.size("counts"))
    return counts.where(at >= 0).select("doc_id", (1 / F.get("counts", at)).alias("weight"))


def common_lines(lines: DataFrame, least: int) -> DataFrame:
    """``doc_id, leaf, line, places, weight`` of lines whose leaf ``least`` documents hold."""
    own = F.array_distinct(F.array_compact("lines.leaf"))
    leaves = (lines.select(F.explode(own).alias("leaf")).groupBy("leaf")
              .agg(F.count("*").alias("docs")).where(F.col("docs") >= least).select("leaf"))
    return (lines.select("doc_id", F.posexplode("lines").alias("place", "x"))
            .select("doc_id", "place", "x.*").join(leaves, "leaf")
            .join(copy_weights(lines), "doc_id", "left").groupBy("doc_id", "leaf", "line")
            .agg(F.array_sort(F.collect_list("place")).alias("places"),
                 F.coalesce(F.max("weight"), F.lit(1.0)).alias("weight")))


def recurring_lines(documents: DataFrame, lines: DataFrame, least: int, fixed: float) -> DataFrame:
    """``leaf, line`` of the ``common_lines`` whose template is boilerplate."""
    unrelated = F.round(F.sum("weight"), 6)
    # A template can't recur more often than its leaf.
    leaves = (lines.groupBy("leaf", "doc_id").agg(F.max("weight").alias("weight"))
              .groupBy("leaf").agg(unrelated.alias("n")).where(F.col("n") >= least).select("leaf"))
    found = (lines.join(leaves, "leaf").groupBy("leaf", "line")
             .agg(F.sum("weight").alias("weight"),
                  F.min(F.struct("doc_id", F.get("places", F.lit(0)).alias("place"))).alias("at")))
    found = keep(found, "leaf_lines")
    # One text of every different line, read from the first document that has it.
    wanted = found.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("at.place", "leaf", "line", "weight")).alias("wanted"))
    signs = F.split(F.regexp_replace("text", "[0-9]+", "0"), "\n")
    texts = (documents.select("doc_id", "text").join(wanted, "doc_id")
             .select("wanted", signs.alias("signs"))
             .select(F.explode(F.transform("wanted", lambda w: F.struct(
                 w.alias("w"), F.get("signs", w["place"]).alias("line")))).alias("x"))
             .select("x.w.leaf", "x.w.line", "x.w.weight",
                     F.split(F.trim("x.line"), r"\s+").alias("tokens")))
    texts = keep(texts, "leaf_tokens")
    each = texts.select("leaf", "line", "weight", F.posexplode("tokens").alias("at", "token"))
    usual = (each.groupBy("leaf", "at", "token").agg(unrelated.alias("n"))
             .where(F.col("n") >= least).drop("n").withColumn("usual", F.lit(True)))
    sign = F.when(F.col("usual"), F.col("token")).otherwise(_FIELD)
    templates = (each.join(usual, ["leaf", "at", "token"], "left").groupBy("leaf", "line")
                 .agg(F.array_sort(F.collect_list(F.struct("at", sign.alias("sign")))).alias("signs"),
                      F.avg(F.coalesce("usual", F.lit(False)).cast("int")).alias("fixed"))
                 .where(F.col("fixed") >= fixed)
                 .select("leaf", "line", F.xxhash64("signs.sign").alias("template")))
    templates = keep(templates, "line_templates")
    boilerplate = (lines.join(templates, ["leaf", "line"]).groupBy("leaf", "template", "doc_id")
                   .agg(F.max("weight").alias("weight")).groupBy("leaf", "template")
                   .agg(unrelated.alias("n")).where(F.col("n") >= least))
    return templates.join(boilerplate, ["leaf", "template"]).select("leaf", "line")


def drop_recurring_lines(documents: DataFrame, least: int = 10, fixed: float = 0.6) -> DataFrame:
    """``documents`` without boilerplate lines, with ``n_lines`` and ``n_dropped``.

    A template is boilerplate when at least ``least`` unrelated documents hold it;
    at least the share ``fixed`` of its tokens must not vary.  The first three tokens must be
    the same but for numbers.  Lines without a token stay.
    NULL texts stay NULL.  Documents stay even when no line is left.
    """
    lines = keep(common_lines(keep(_lines(documents), "document_lines"), least), "common_lines")
    recurring = recurring_lines(documents, lines, least, fixed)
    dropped = (lines.join(recurring, ["leaf", "line"]).groupBy("doc_id")
               .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("_places")))
    whole = F.split("text", "\n")
    left = F.filter(whole, lambda line, i: ~F.array_contains("_places", i))
    return (documents.drop("n_lines", "n_dropped").join(dropped, "doc_id", "left")
            .withColumn("n_lines", F.coalesce(F.size(whole), F.lit(0)).cast("long"))
            .withColumn("n_dropped", F.when(F.col("_places").isNull(), 0)
                        .otherwise(F.size("_places")).cast("long"))
            .withColumn("text", F.when(F.col("_places").isNull(), F.col("text"))
                        .otherwise(F.array_join(left, "\n")))
            .drop("_places"))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that many unrelated documents share,
    with the number of its lines and of those dropped."""
    return drop_recurring_lines(landed(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", "text")
