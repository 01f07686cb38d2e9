"""Headline scoring: agreement on articles kept out of fitting, and odd titles."""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import functions as F

from sentibar.operators.scoring import fit_scorer, score_headlines
from sentibar.plans import inputs, news


def test_held_out_labels_are_found_better_than_by_the_most_frequent_one(spark, medium):
    labels = inputs.probabilities(spark, medium).where(F.col("model") == inputs.SCORER)
    rows = (inputs.current_news(spark, medium).select("symbol", "article_id", "title")
            .join(labels.select("article_id", F.col("label").alias("truth")), "article_id")
            .where("truth is not null").cache())
    held_out = F.crc32(F.col("article_id").cast("binary")) % 5 == 0
    scorer = fit_scorer(rows.where(~held_out).withColumnRenamed("truth", "label"))
    found = score_headlines(rows.where(held_out), scorer)
    both = found.join(rows.select("symbol", "article_id", "truth"), ["symbol", "article_id"])
    agreed = both.select(F.avg((F.col("label") == F.col("truth")).cast("int"))).first()[0]
    counts = [r["count"] for r in both.groupBy("truth").count().collect()]
    assert agreed > max(counts) / sum(counts) + 0.1


def test_whole_titles_count_and_blank_ones_stay_empty(spark):
    # Made-up headlines for the test; the long one only turns negative at its end.
    labelled = [("Quartz surges", "positive"), ("Quartz slumps", "negative"), ("Quartz meets", "neutral"),
                ("Quartz", None), (None, "positive")] * 5
    scorer = fit_scorer(spark.createDataFrame(labelled, "title string, label string"))
    rows = [("1", "Labs SURGES"), ("2", " ".join(["steady"] * 5000) + " slumps"), ("3", "Labs meets"),
            ("4", None), ("5", " - "), ("6", "")]
    articles = spark.createDataFrame([("QRTZ", *r) for r in rows],
                                     "symbol string, article_id string, title string")
    out = {r.article_id: r for r in score_headlines(articles, scorer).collect()}
    assert [out[k].label for k in "123456"] == ["positive", "negative", "neutral", None, None, None]
    assert out["4"].positive is None
    for k in "123":
        assert abs(out[k].positive + out[k].negative + out[k].neutral - 1) < 1e-9


def test_without_labelled_titles_all_scores_are_null(spark):
    none = spark.createDataFrame([], "title string, label string")
    assert fit_scorer(none) is None
    articles = spark.createDataFrame([("A", "1", "Labs")], "symbol string, article_id string, title string")
    assert score_headlines(articles, None).first().label is None


def test_every_current_article_is_scored(spark, odd):
    out = news.score_headlines(spark, odd)
    assert out.count() == inputs.current_news(spark, odd).count()


def test_a_model_of_the_caller_gets_each_title_once(spark, scratch):
    def load():
        open(os.path.join(scratch, f"load-{os.getpid()}-{uuid.uuid4().hex}"), "w").close()

        def predict(titles):
            with open(os.path.join(scratch, f"batch-{uuid.uuid4().hex}"), "w") as file:
                file.write("\n".join(titles))
            up = np.array([title.count("up") for title in titles], float)
            return np.stack([up, np.ones(len(titles)), np.zeros(len(titles))], axis=1)

        return predict

    # Made-up headlines; every one is shared by three symbols.
    rows = [(symbol, str(i), f"stock {i} " + "up " * (i % 3)) for i in range(500) for symbol in "ABC"]
    rows += [("A", "none", None), ("A", "blank", "  ")]
    articles = spark.createDataFrame(rows, "symbol string, article_id string, title string").repartition(8)
    out = {(r.symbol, r.article_id): r for r in score_headlines(articles, load, batch_size=50).collect()}
    assert len(out) == len(rows)
    for (_, number), r in out.items():
        up = int(number) % 3 if number.isdigit() else None
        assert r.positive == (None if up is None else up / (up + 1))
        assert r.label == (None if up is None else "positive" if up else "negative")
    files = os.listdir(scratch)
    batches = [open(os.path.join(scratch, f)).read().split("\n") for f in files if f.startswith("batch")]
    assert sorted(t for batch in batches for t in batch) == sorted({r[2] for r in rows[:1500]})
    assert 1 < max(map(len, batches)) <= 50
    workers = [f.split("-")[1] for f in files if f.startswith("load")]
    assert len(workers) == len(set(workers))


def test_the_learnt_table_holds_every_word(spark):
    rows = spark.range(70_000).select(F.concat(F.lit("word"), "id").alias("title"), F.when(
        F.col("id") % 2 == 0, "positive").otherwise("negative").alias("label"))
    scorer = fit_scorer(rows)
    assert scorer.words.count() == 70_000
    asked = rows.select(F.lit("A").alias("symbol"), F.col("label").alias("article_id"), "title")
    assert score_headlines(asked, scorer).where("label <> article_id").count() == 0


def test_words_are_learnt_from_labelled_titles_that_were_joined_once(spark, small, scratch, monkeypatch):
    read = []
    monkeypatch.setattr(news.scoring, "fit_scorer", lambda labelled: read.extend(labelled.inputFiles()))
    articles = inputs.current_news(spark, small).select("article_id", "title")
    assert news.learnt_scorer(spark, small, articles, scratch) is None
    assert read and all(scratch in path for path in read)
