import numpy as np

from sentibar.llm import neighbours


def test_recall_and_exact_ranking(spark, medium):
    rows = spark.read.parquet(f"{medium}/embeddings.parquet").select("vec_id", "embedding").collect()
    # Odd vectors are made up for the test: missing, zero, unusable and repeated ones.
    odd = [None, [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [float("inf")] * 64]
    data = [(r.vec_id, r.embedding) for r in rows] + [(1000 + 20 * i, v) for i, v in enumerate(odd)]
    data += [(2000 + i, rows[0].embedding) for i in range(60)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>").repartition(4)
    got = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), leaf_rows=50).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    sound = {i: np.array(np.float32(v), float) for i, v in data if v not in odd}
    assert set(got) == {i for i in sound if i % 20 == 0}
    hits = 0
    for query, found in got.items():
        scores = {i: float(v @ sound[query]) for i, v in sound.items() if i != query}
        true = sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:20]
        found.sort()
        assert [f[0] for f in found] == list(range(1, 21))
        assert all(abs(score - scores[i]) < 1e-12 for _, i, score in found)
        hits += len(set(true) & {f[1] for f in found})
        if query == 2000:
            assert [f[1] for f in found] == true
    assert hits >= 0.9 * 20 * len(got)
    # Smaller blocks join fewer leaves, or split them, and change nothing.
    queries = df.where("vec_id % 20 = 0")
    for rows in (200, 20):
        split = neighbours.nearest(df, queries, leaf_rows=50, block_rows=rows).collect()
        assert {(r.query_id, r.rank, r.vec_id) for r in split} == {
            (q, f[0], f[1]) for q, found in got.items() for f in found}
    few = df.where("vec_id in (1, 2, 20)")
    assert neighbours.nearest(few, few.where("vec_id = 20")).count() == 2
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0
