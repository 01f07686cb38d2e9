"""From landed documents to training tokens.

Languages are identified and foreign matter rejected, boilerplate lines are
dropped, near copies removed, sources mixed to their weights and the texts
encoded.  Every stage takes all documents that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar.llm import byte_pairs, languages, line_templates, near_copies, source_mix
from sentibar.llm.tables import keep, landed


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the language found as ``lang``; rejected ones leave."""
    found = languages.predict(F.col("text"), languages.fit(docs))
    return (docs.withColumn("_found", found).where("not _found.rejected")
            .withColumn("lang", F.col("_found.lang")).select(*docs.columns))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without boilerplate lines; those of which nothing is left leave."""
    left = line_templates.drop_recurring_lines(docs).where(
        (F.col("n_dropped") == 0) | F.regexp_like("text", F.lit(r"\S")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_copies(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the texts, only where they decode to the text again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.encoded_documents(docs, ranks)
    return (coded.where(F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"))
            .select("doc_id", "lang", "source", "token_ids"))


STAGES = [
    ("language", identify_language),
    ("lines", drop_lines),
    ("copies", drop_copies),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed documents; each result is a written table."""
    docs = landed(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), f"corpus_{name}")
    return docs
