"""Language identification by nearest centroid.

Texts become TF-IDF vectors of byte trigrams; every language is described by
a few centroids, the means of its clusters of training vectors.  A text takes
the language of the centroid with the largest cosine and is rejected when
even that one is far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar.llm.tables import keep, landed

#: Lower-case letters stay; other ASCII characters become a space.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_BLANK = 0x202020
_LETTER = regex.compile(r"\p{L}")


def trigrams(text: str) -> np.ndarray:
    """Codes (0 to 2**24 - 1) of the byte trigrams of the text's letters."""
    letters = f" {text.lower()} ".encode().translate(_LETTERS)
    b = np.frombuffer(letters, np.uint8).astype(np.int32)
    codes = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    return codes[codes != _BLANK]


@dataclass(frozen=True)
class LanguageModel:
    """Ascending trigram codes with their IDF weights, and one unit centroid per row."""

    codes: bytes
    idf: bytes
    centroids: bytes
    labels: tuple[str, ...]
    unknown_idf: float
    min_cosine: float


def weights(text: str, codes: np.ndarray, idf: np.ndarray,
            unknown_idf: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``codes`` (ascending) of the text's known trigrams and their weights in
    its unit TF-IDF vector.  Unknown trigrams lengthen the vector before it is scaled, so
    strange texts lie far from every centroid."""
    found, counts = np.unique(trigrams(text), return_counts=True)
    places = np.searchsorted(codes, found)
    known = np.isin(found, codes, assume_unique=True)
    places = places[known]
    values = (counts[known] * idf[places]).astype(np.float32)
    length = float(np.sqrt(values @ values + (counts[~known].sum() * unknown_idf) ** 2))
    return places, values / length if length else values


def _clusters(vectors: np.ndarray, wanted: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of at most ``wanted`` clusters by cosine; the first is the
    vector nearest the mean, each next the one farthest from those chosen."""
    chosen = [int(np.argmax(vectors @ vectors.mean(0)))]
    while len(chosen) < min(wanted, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(1))))
    centres = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[nearest == k].sum(0) for k in range(len(centres))])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
    return centres.astype(np.float32)


def fit(labelled: DataFrame, text: str = "text", label: str = "lang",
        sample_per_label: int = 300, centroids: int = 3,
        min_cosine: float = 0.03) -> LanguageModel | None:
    """Learn the labels of ``labelled``; rows without text or label are ignored.

    The model is fitted on a bounded sample: about ``sample_per_label`` rows of
    each label, chosen by a hash of the text, so reruns choose the same; a repeated
    text counts once.  Trigrams of a single text tell nothing about a language and
    count as unknown.  The driver receives the sample's trigram counts and
    ``centroids`` vectors per label, never texts.  None when no row has both text and
    label.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where(
        "text is not null and label is not null")
    share = {r.label: sample_per_label / r.n
             for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not share:
        return None
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    limits = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    sample = keep(rows.where(part < limits[F.col("label")]).distinct(), "language_sample")

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(trigrams(t)) for t in batch["text"].to_pylist()]
            if found:
                codes, docs = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes, pa.int32()), pa.array(docs, pa.int64())], ["code", "docs"])

    size = sample.count()
    top = (sample.select("text").mapInArrow(document_counts, "code int, docs long")
           .groupBy("code").agg(F.sum("docs").alias("docs"))
           .where(F.col("docs") >= min(2, size)).toPandas().sort_values("code"))
    codes = top["code"].to_numpy(np.int32)
    idf = np.log((1 + size) / (1 + top["docs"].to_numpy(float))).astype(np.float32) + 1
    unknown = float(np.log(1 + size) + 1)

    def centres(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros((len(rows), len(codes)), np.float32)
        for row, text in zip(found, rows["text"]):
            places, values = weights(text, codes, idf, unknown)
            row[places] = values
        made = _clusters(found, centroids)
        return pd.DataFrame({"label": rows["label"].iloc[0], "centre": [c.tobytes() for c in made]})

    made = sample.groupBy("label").applyInPandas(centres, "label string, centre binary").toPandas()
    made = made.sort_values(["label", "centre"])
    return LanguageModel(codes.tobytes(), idf.tobytes(), b"".join(made["centre"]), tuple(made["label"]),
                         unknown, min_cosine)


def predict(text: Column, model: LanguageModel | None) -> Column:
    """``struct<lang, score, rejected>`` of a text column.

    ``score`` is the largest cosine (0 to 1).  Texts that are NULL or without a
    letter are ``und`` with score 0; they and texts nearer than
    ``model.min_cosine`` to no centroid are ``rejected``.  Without a model all
    texts are ``und``.
    """
    if model is None or not model.labels:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"),
                        F.lit(True).alias("rejected"))

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        codes, idf = np.frombuffer(model.codes, np.int32), np.frombuffer(model.idf, np.float32)
        centres = np.frombuffer(model.centroids, np.float32).reshape(len(model.labels), -1)
        langs, scores = [], []
        for scalar in texts:
            value = scalar.as_py()
            if value is None or not _LETTER.search(value):
                langs.append("und")
                scores.append(0.0)
                continue
            places, values = weights(value, codes, idf, model.unknown_idf)
            cosines = centres[:, places] @ values
            best = int(cosines.argmax())
            langs.append(model.labels[best])
            scores.append(min(1.0, max(0.0, float(cosines[best]))))
        rejected = [lang == "und" or s < model.min_cosine for lang, s in zip(langs, scores)]
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
             pa.array(rejected, pa.bool_())], ["lang", "score", "rejected"])

    # Spark copies a deterministic function into a filter on its result, and runs it twice.
    return nearest.asNondeterministic()(text)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document.  A fifth of the documents, chosen by a checksum
    of the id, is kept out of training so that accuracy can be measured on it."""
    documents = landed(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             predict(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    "found.score", "found.rejected"))
