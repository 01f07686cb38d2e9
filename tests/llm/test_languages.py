from pyspark.sql import functions as F

from sentibar.llm import languages


def test_held_out_accuracy_and_defined_results(spark, medium):
    found = languages.predicted_languages(spark, medium)
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    assert found.where("rejected").count() == 0
    assert found.where("score < 0 or score > 1").count() == 0


def test_rejects_texts_without_letters_or_far_from_all_centroids(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    model = languages.fit(docs)
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3 ###",), ("你好世界 你好世界",), ("The of and",)],
                                "text string")
    rows = odd.select(languages.predict(F.col("text"), model).alias("r")).select("r.*").collect()
    assert [r.lang for r in rows[:3]] == ["und"] * 3
    assert [r.rejected for r in rows] == [True] * 4 + [False]
    assert rows[4].lang == "en"


def test_no_training_rows_and_empty_table(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert languages.fit(empty) is None
    one = spark.createDataFrame([("abc",)], "text string")
    assert one.select(languages.predict(F.col("text"), None).lang).first()[0] == "und"


def test_texts_without_a_common_trigram_and_repeated_rows(spark):
    rows = [("abcabc", "a"), ("xyzxyz", "b")]
    model = languages.fit(spark.createDataFrame(rows, "text string, lang string"))
    found = spark.createDataFrame(rows, "text string, lang string").select(
        languages.predict(F.col("text"), model).alias("r")).select("r.*").collect()
    assert all(r.rejected for r in found)
    model = languages.fit(spark.createDataFrame(rows * 50 + [("abcab", "a"), ("xyzx", "b")], "text string, lang string"))
    found = spark.createDataFrame([("bcabc",), ("zxyz",)] * 2, "text string").select(
        languages.predict(F.col("text"), model).alias("r")).select("r.*").collect()
    assert [r.lang for r in found] == ["a", "b"] * 2


def test_a_filter_on_the_result_predicts_once(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    kept = docs.withColumn("r", languages.predict(F.col("text"), languages.fit(docs))).where("not r.rejected")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
