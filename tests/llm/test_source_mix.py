import random
from fractions import Fraction

from pyspark.sql import functions as F

from sentibar.llm import source_mix


def dealt(weights, seats):
    """Seat by seat to the highest quotient."""
    got = [0] * len(weights)
    for _ in range(seats):
        best = max(range(len(weights)), key=lambda i: (Fraction(weights[i], 2 * got[i] + 1), -i))
        got[best] += 1
    return got


def test_apportion_equals_dealing_seat_by_seat(spark):
    random.seed(5)
    cases = [([random.choice([0, 1, 3, 10, 400, random.randint(1, 999)])
               for _ in range(random.randint(1, 30))], random.randint(0, 300)) for _ in range(25)]
    cases.append(([1] * 40, 19))
    cases.append(([1000] + [4] * 60, 100))
    rows = [(g, i, w, n) for g, (ws, n) in enumerate(cases) for i, w in enumerate(ws)]
    df = spark.createDataFrame(rows, "g int, i int, w long, n int")
    got = source_mix.apportion(df, "w", F.col("n"), ["g"], "i", "seats").collect()
    for g, (ws, n) in enumerate(cases):
        mine = [r.seats for r in sorted(got, key=lambda r: r.i) if r.g == g]
        assert mine == (dealt(ws, n) if sum(ws) else [0] * len(ws)), (ws, n)


def test_mix_meets_targets_and_limits(spark, medium):
    rows = source_mix.word_shares(spark, medium).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    assert len(rows) == len(docs)
    taken, target = {}, {}
    for r in rows:
        source = docs[r.doc_id].source
        assert 0 <= r.taken <= 3 * r.size
        taken[source] = taken.get(source, 0) + r.taken
        target[source] = r.target
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1
    for source in taken:
        assert abs(taken[source] - target[source]) <= 64, source
    again = source_mix.word_shares(spark, medium).collect()
    assert sorted(rows) == sorted(again)


def test_odd_rows(spark):
    rows = [(1, None, "b", 9), (2, "", "a", 9), (3, "x " * 50, None, 9), (4, "y " * 1000, "a", 9),
            (5, "z z\x1cz", "b", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    got = {r.doc_id: r for r in source_mix.mix(df).collect()}
    assert [got[i].size for i in range(1, 6)] == [0, 0, 50, 1000, 1]
    # b may take 3 words, the source without a name 150; a gets what they can't take
    assert round(got[1].target) == 3 and round(got[3].target) == 150 and round(got[4].target) == 898
    assert got[3].taken == 150 and got[5].taken == 3 and abs(got[4].taken - 898) <= 64
    assert source_mix.mixed_documents(df).columns == df.columns
    assert source_mix.mixed_documents(df).where("doc_id = 3").count() == 3
    assert source_mix.mix(df.limit(0)).count() == 0


def test_whole_documents_meet_targets_and_long_ones_stay(spark):
    # Every tenth document is twenty times as long; a is to give four ninths of its words.
    rows = [(i, "w " * (2000 if i % 10 == 0 else 100), "a" if i < 900 else "b") for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = {r.source: r.target for r in source_mix.mix(df).join(df, "doc_id")
              .select("source", "target").distinct().collect()}
    got = source_mix.mixed_documents(df).selectExpr("source", "size(split(trim(text), ' ')) n").collect()
    for source in "ab":
        assert abs(sum(r.n for r in got if r.source == source) - target[source]) < 2000
    assert 25 <= sum(r.n == 2000 for r in got if r.source == "a") <= 55


def test_whole_documents_follow_the_blocks_dealt(spark):
    rows = [(i, "w " * (30 + i * 7 % 90), "abc"[i % 3]) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.doc_id: r for r in source_mix.mix(df, shards=30).collect()}
    copies = {r.doc_id: r["count"] for r in source_mix.mixed_documents(df, shards=30)
              .groupBy("doc_id").count().collect()}
    for i, r in taken.items():  # only documents at the ends of a run are rounded
        assert r.taken // r.size <= copies.get(i, 0) <= -(-r.taken // r.size), r
    for source in range(3):
        mine = [i for i in taken if i % 3 == source]
        assert abs(sum(copies.get(i, 0) * taken[i].size - taken[i].taken for i in mine)) < 120
