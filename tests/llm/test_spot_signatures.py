import hashlib
import time

from pyspark.sql import functions as F

from sentibar.llm import spot_signatures as spot


def test_edited_texts_and_likeness(spark, medium, odd):
    for folder in (medium, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy(F.desc("doc_id")).collect()
        rows = {r.doc_id: r for r in spot.edited_likeness(spark, folder).collect()}
        assert len(rows) == len(docs)
        for doc, after in zip(docs, docs[1:] + docs[:1]):
            text, other, r = doc.text or "", after.text or "", rows[doc.doc_id]
            half = len(text) // 2
            edited = text[:len(text) - half] + other[:half]
            assert r.n_chars == len(text)
            assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            parts = [{f[i:i + 8] for i in range(0, len(f), 8)}
                     for f in (r.fingerprint, r.edited_fingerprint, rows[after.doc_id].fingerprint)]
            for near, b in ((r.near_edited, parts[1]), (r.near_next, parts[2])):
                union = parts[0] | b
                assert abs(near - (len(parts[0] & b) / len(union) if union else 1)) < 1e-12
        alike = sum(r.near_edited > r.near_next for r in rows.values())
        assert alike > 0.9 * len(rows)


def test_few_documents(spark, scratch):
    for i, texts in enumerate([["one"], [None, "", "###"], []]):
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        df.write.parquet(f"{scratch}/{i}/documents.parquet")
        rows = spot.edited_likeness(spark, f"{scratch}/{i}").orderBy("doc_id").collect()
        assert len(rows) == len(texts)
    one = spot.edited_likeness(spark, f"{scratch}/0").first()
    assert one.near_next == 1 and one.n_chars == 3


def test_spots_pass_over_anchors(spark):
    texts = ["the big dog", "the big, AND dog", "big dog of", "of the dog", "...", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    sets = [r[0] for r in df.select(spot.spots(F.col("text"))).collect()]
    assert sets[0] == sets[1] and len(sets[0]) == 1
    assert [len(s) for s in sets] == [1, 1, 2, 2, 1, 0, 0]


def test_similar_documents_equal_all_pairs(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    got = {(r.doc_id, r.other_id) for r in spot.similar_documents(docs).collect()}
    sets = {}
    for r in docs.select("doc_id", spot.spots(F.col("text")).alias("s")).orderBy("doc_id").collect():
        sets.setdefault(frozenset(r.s), r.doc_id)
    sets.pop(frozenset(), None)
    items = [(d, s) for s, d in sets.items()]
    want = {(min(a, b), max(a, b)) for i, (a, s) in enumerate(items) for b, t in items[:i]
            if len(s & t) >= 0.8 * len(s | t)}
    assert got == want and want


def test_long_runs_of_anchors_take_seconds(spark):
    rows = spark.range(3).select(F.concat(F.repeat(F.lit("a "), 500_000), F.element_at(F.array(
        F.lit(""), F.lit("word"), F.lit("two words")), F.col("id").cast("int") + 1)).alias("text"))
    start = time.perf_counter()
    found = rows.select(F.size(spot.spots(F.col("text"))).alias("n")).collect()
    assert [r.n for r in found][2] == 1
    assert time.perf_counter() - start < 30
