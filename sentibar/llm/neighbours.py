"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree halves the space again and again by planes between two random
vectors.  All vectors are filed under their leaf in each tree.  A query walks
all trees with one priority queue, always going on where it lies least far on
the wrong side of a plane, and its vectors are then ranked exactly.  Neighbouring
leaves are ranked together, so that each query gets one list from all of them.
"""

from __future__ import annotations

import pickle
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibar.llm.tables import keep, landed


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more coordinate gives all vectors the same length, so that the largest
    inner product belongs to the smallest angle."""
    rest = np.sqrt(np.maximum(0.0, longest**2 - (vectors**2).sum(1)))
    return np.hstack([vectors, rest[:, None]])


def _plane(rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """A plane across the line between two random vectors, through the median."""
    size = rows.shape[1]
    a, b = rows[rng.choice(len(rows), 2)] if len(rows) else rng.normal(size=(2, size))
    plane = a - b if np.any(a != b) else rng.normal(size=size)
    plane = plane / np.linalg.norm(plane)
    return plane, float(np.median(rows @ plane)) if len(rows) else 0.0


def grow(sample: np.ndarray, trees: int, depth: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Planes ``(tree, node, coordinate)`` and their offsets; node ``i`` has the
    children ``2 i + 1`` and ``2 i + 2``."""
    rng = np.random.default_rng(seed)
    nodes = 2**depth - 1
    planes, offsets = np.zeros((trees, nodes, sample.shape[1])), np.zeros((trees, nodes))
    for tree in range(trees):
        held = {0: np.arange(len(sample))}
        for node in range(nodes):
            rows = held.pop(node)
            plane, offset = _plane(sample[rows], rng)
            heights = sample[rows] @ plane
            planes[tree, node], offsets[tree, node] = plane, offset
            held[2 * node + 1], held[2 * node + 2] = rows[heights <= offset], rows[heights > offset]
    return planes, offsets


def leaves(vectors: np.ndarray, planes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The leaf of each vector in every tree, numbered over all trees."""
    trees, nodes = offsets.shape
    found = np.empty((len(vectors), trees), np.int64)
    for tree in range(trees):
        node = np.zeros(len(vectors), np.int64)
        while len(node) and node[0] < nodes:
            side = (vectors * planes[tree, node]).sum(1) > offsets[tree, node]
            node = 2 * node + 1 + side
        found[:, tree] = tree * (nodes + 1) + node - nodes
    return found


def probes(query: np.ndarray, planes: np.ndarray, offsets: np.ndarray, wanted: int) -> list[int]:
    """The ``wanted`` most promising leaves of all trees for one query."""
    trees, nodes = offsets.shape
    heights = (planes @ query - offsets).tolist()
    queue = [(0.0, tree, 0) for tree in range(trees)]
    found: list[int] = []
    while queue and len(found) < wanted:
        wrong, tree, node = heappop(queue)
        while node < nodes:
            height = heights[tree][node]
            near = 2 * node + 1 + (height > 0)
            heappush(queue, (max(wrong, abs(height)), tree, 4 * node + 3 - near))
            node = near
        found.append(tree * (nodes + 1) + node - nodes)
    return found


@lru_cache(maxsize=2)
def _forest(packed: bytes):
    return pickle.loads(packed)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL or zero, all components finite."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, sound) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, trees: int = 10,
            probed: float = 0.12, leaf_rows: int = 400, sample_rows: int = 20_000,
            block_rows: int = 50_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: of each query its ``neighbours`` of largest
    inner product, ties to the smaller id, never itself.

    Both tables have ``vec_id, embedding`` with one number of components;
    queries are rows of ``vectors``.  Planes are set on about ``sample_rows``
    vectors, and every vector is filed.  Equal vectors are filed once with as
    many of their smallest ids as a result can hold, so frequent vectors cost
    no more than others.  A query probes the share ``probed`` of all leaves: more
    find more of the true neighbours, and the work grows with it.  No task compares
    more than about ``block_rows`` queries with as many vectors at once.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        usable(F.col("embedding")))
    smallest = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    unique = keep(rows.withColumn("_n", smallest).where(F.col("_n") <= neighbours + 1)
                  .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                  .withColumn("key", F.get("ids", F.lit(0))), "unique_vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    size, longest = unique.agg(F.count("*"), F.max(length)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not size:
        return spark.createDataFrame([], schema)
    part = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < 1_000_000 * sample_rows / size
    chosen = unique.where(part).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(chosen):
        chosen = unique.select("embedding").limit(1).toArrow()["embedding"].combine_chunks()
    depth = int(np.log2(max(1.0, min(size / leaf_rows, len(chosen) / 8))))
    wanted_leaves = int(np.ceil(probed * trees * 2**depth))
    # Leaves of one subtree are ranked together up to ``block_rows``; larger leaves are split.
    leaf_size = size / 2**depth
    joined = min(depth, int(np.log2(max(1.0, block_rows / leaf_size))))
    parts = int(np.ceil(leaf_size / block_rows))
    forest = spark.sparkContext.broadcast(pickle.dumps(
        (*grow(_lifted(_matrix(chosen), longest), trees, depth), longest)))

    @F.arrow_udf("array<long>")
    def filed(embeddings: pa.Array) -> pa.Array:
        planes, offsets, longest = _forest(forest.value)
        found = leaves(_lifted(_matrix(embeddings), longest), planes, offsets)
        return pa.array(list(found), pa.list_(pa.int64()))

    @F.arrow_udf("array<array<long>>")
    def asked(embeddings: pa.Array) -> pa.Array:
        """Leaves to probe, in one list for each subtree."""
        planes, offsets, _ = _forest(forest.value)
        found = []
        for query in np.pad(_matrix(embeddings), ((0, 0), (0, 1))):
            probed = np.sort(probes(query, planes, offsets, wanted_leaves))
            found.append(np.split(probed, np.flatnonzero(np.diff(probed >> joined)) + 1))
        return pa.array(found, pa.list_(pa.list_(pa.int64())))

    def ranked(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """Of one subtree, the best vectors for each query from the leaves it probes."""
        if asking.empty or held.empty:
            return pd.DataFrame({"query": [], "key": [], "score": []})
        held = held.sort_values("leaf")
        embeddings, keys = np.stack(held["embedding"]), held["key"].to_numpy()
        leaf, starts = np.unique(held["leaf"].to_numpy(), return_index=True)
        vectors = np.stack(asking["vector"])
        probing = np.concatenate(asking["leaves"].tolist())
        rows = np.repeat(np.arange(len(asking)), asking["leaves"].map(len))
        order = np.argsort(probing, kind="stable")
        cuts = np.searchsorted(probing[order], [leaf, leaf + 1])
        scores = np.full((len(asking), neighbours + 1), -np.inf)
        best = np.zeros(scores.shape, np.int64)
        for first, last, start, end in zip(*cuts, starts, [*starts[1:], len(keys)]):
            for at in range(first, last, 4096):
                some = rows[order[at:min(last, at + 4096)]]
                all_scores = np.hstack([scores[some], vectors[some] @ embeddings[start:end].T])
                all_keys = np.hstack([best[some], np.broadcast_to(keys[start:end], (len(some), end - start))])
                top = np.lexsort((all_keys, -all_scores), axis=1)[:, :neighbours + 1]
                scores[some] = np.take_along_axis(all_scores, top, 1)
                best[some] = np.take_along_axis(all_keys, top, 1)
        query, place = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"query": asking["query"].to_numpy()[query], "key": best[query, place],
                             "score": scores[query, place]})

    wanted = queries.select(F.col("vec_id").alias("query_id"),
                            F.col("embedding").cast("array<double>").alias("embedding"))
    wanted = keep(wanted.join(unique.select("embedding", "key"), "embedding").select("query_id", F.col("key").alias("query")), "vector_queries")
    blocks = wanted.count() // block_rows + 1

    def dealt(key: str, count: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))

    asking = (unique.join(wanted.select(F.col("query").alias("key")).distinct(), "key", "left_semi")
              .select(F.col("key").alias("query"), F.col("embedding").alias("vector"),
                      F.explode(asked("embedding")).alias("leaves"))
              .select("*", F.shiftright(F.get("leaves", F.lit(0)), joined).alias("subtree"),
                      dealt("query", blocks).alias("block"), every(parts).alias("part")))
    held = (unique.select("key", "embedding", F.explode(filed("embedding")).alias("leaf"))
            .select("*", F.shiftright("leaf", joined).alias("subtree"),
                    every(blocks).alias("block"), dealt("key", parts).alias("part")))
    place = ("subtree", "block", "part")
    met = (asking.groupBy(*place).cogroup(held.groupBy(*place))
           .applyInPandas(ranked, "query long, key long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    # Different vectors may tie, so as many vectors as ids are kept.
    top = (met.groupBy("query", "key").agg(F.max("score").alias("score"))
           .withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= neighbours + 1)
           .join(unique.select("key", "ids"), "key")
           .select("query", "score", F.explode("ids").alias("vec_id")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = top.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= neighbours + 1)
    lists = top.groupBy("query").agg(F.array_sort(F.collect_list(
        F.struct(F.col("_n"), "vec_id", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    return (wanted.join(lists, "query")
            .select("query_id", F.posexplode(others).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = landed(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
