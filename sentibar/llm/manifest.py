"""A hash tree over a set of documents, and proofs that single ones belong to it.

Each document has a digest, its leaf.  The leaves of a source, by ``doc_id``, are
hashed in runs of 16, the results again, until one digest is left: the source's
subroot.  Subroots are hashed likewise to the root of the whole set, so a root of
64 characters pins every field of every document.

The tree is stored as rows that name the run above them.  A recursive query climbs
them: it collects the other digests of every run on its way, which prove a
document's place, and folds in the document's digest of today.  Only unchanged
documents arrive at the stored root.  Leaves of one run share all that lies above
it and climb together.  Texts are read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentibar.llm.tables import keep

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 16
#: The tree over all subroots.  Names of sources' own trees start with ``-`` or ``=``.
TOP = "*"

#: Climbs from the lowest runs to the root, a level in each step, and appends the
#: digests found beside the way.  ``folds`` are the different digests that a run's
#: documents of today lead to.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT id AS run, 0 AS steps, tree, parent, slot, digest, folds, '' AS siblings
  FROM {families}
  UNION ALL
  SELECT run, steps + 1, tree, parent, slot, digest,
         transform(folds, fold -> sha2(concat(before, fold, after), 256)), concat(before, after)
  FROM (SELECT c.run, c.steps, n.tree, n.parent, n.slot, n.digest, c.folds,
               array_join(slice(n.children, 1, c.slot), '') AS before,
               array_join(slice(n.children, c.slot + 2, size(n.children)), '') AS after
        FROM climb c JOIN {nodes} n ON c.parent = n.id)
)
SELECT run AS id, max_by(digest, steps) FILTER (WHERE tree <> '*') AS subroot,
       max_by(digest, steps) AS root, max(CASE WHEN parent IS NULL THEN folds END) AS folds,
       array_join(transform(array_sort(collect_list(struct(steps, siblings))), s -> s.siblings), '')
         AS siblings
FROM climb GROUP BY run
"""


def leaf_digest(*fields: Column) -> Column:
    """Digest of one record.  Each field's length stands before it, so that no other
    split of the same characters has the same digest."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0, and the number of its
    ``peers``.

    Rows are sorted over all partitions and numbered in each of them; one row for
    each tree and partition tells how many came before.  So no task needs to hold a
    whole tree.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = keep(sorted_rows.withColumn("_row", F.monotonically_increasing_id()), "manifest_rows")
    rows = rows.withColumn("_part", F.shiftright("_row", 33))  # the partition's number
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("tree", "_part").agg(F.min("_row").alias("first"), F.count("*").alias("held"))
             .select("tree", "_part", F.sum("held").over(tree).alias("peers"),
                     (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("_shift")))
    return (rows.join(parts, ["tree", "_part"]).withColumn("place", F.col("_row") + F.col("_shift"))
            .drop("_row", "_part", "_shift"))


def _runs(rows: DataFrame, *columns: str) -> DataFrame:
    """One row for each run of neighbours, with ``columns`` of its ``members``."""
    members = F.sort_array(F.collect_list(F.struct("place", *columns)))
    return rows.groupBy("tree", F.expr(f"place div {WIDTH}").alias("place")).agg(
        members.alias("members"), F.max("peers").alias("below"),
        F.ceil(F.max("peers") / WIDTH).alias("peers"))


def _upper_levels(rows: DataFrame, level: int) -> DataFrame | None:
    """The levels above ``rows``, which are nodes of level ``level``; each is written."""
    most, levels = rows.agg(F.max("peers")).first()[0] or 0, []
    while most > 1:
        level += 1
        runs = _runs(rows.where("peers > 1"), "digest").withColumn(
            "children", F.transform("members", lambda m: m.digest))
        rows = keep(runs.select("tree", F.lit(level).alias("level"), "place", "peers", "children", F.sha2(
            F.array_join("children", ""), 256).alias("digest")), "manifest_level")
        levels.append(rows)
        most = -(-most // WIDTH)
    found = None
    for rows in levels:
        found = rows if found is None else found.unionByName(rows)
    return found


def _linked(nodes: DataFrame, subroots: DataFrame) -> DataFrame:
    """``nodes`` with an ``id``, that of the run above each (``parent``) and their
    ``slot`` in it.  Above a subroot is a run of the top tree, above the root nothing."""

    def name(tree, level, place) -> Column:
        return F.concat_ws("/", tree, level, F.expr(f"{place} div {WIDTH}"))

    def slot(place: str) -> Column:
        return F.pmod(F.col(place), F.lit(WIDTH)).cast("int").alias("slot")

    inner = nodes.where("peers > 1").select(
        "*", name(F.col("tree"), F.col("level") + 1, "place").alias("parent"), slot("place"))
    tops = subroots.select("tree", F.col("place").alias("_top"), F.col("peers").alias("_sources"))
    above = F.when(F.col("_sources") > 1, name(F.lit(TOP), F.lit(1), "_top"))
    outer = nodes.where("peers = 1").join(tops, "tree", "left").select(
        *nodes.columns, above.alias("parent"), slot("_top"))
    return inner.unionByName(outer).withColumn("id", F.concat_ws("/", "tree", "level", "place"))


def build(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store the tree over ``leaves`` and return its lowest runs and the nodes above.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` and ``found``, the digest of the
    record as it is today.  Sources are ordered bytewise, NULL first; documents by
    ``doc_id``, NULL first, then digest, so that repeated rows keep a leaf each.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    rows = _placed(leaves.select(tree.alias("tree"), "doc_id", "leaf", "found"),
                   ["doc_id", "leaf", "found"])
    runs = _runs(rows, "doc_id", "leaf", "found").withColumn(
        "leaves", F.transform("members", lambda m: m.leaf))

    def folded(member: Column, slot: Column) -> Column:
        whole = F.concat(F.slice("leaves", F.lit(1), slot), F.array(member.found),
                         F.slice("leaves", slot + 2, F.size("leaves")))
        return F.when(F.col("below") == 1, member.found).otherwise(F.sha2(F.array_join(whole, ""), 256))

    digest = F.when(F.col("below") == 1, F.col("leaves")[0]).otherwise(
        F.sha2(F.array_join("leaves", ""), 256))
    runs = runs.withColumn("folded", F.transform("members", folded))
    runs = runs.withColumn("folds", F.array_distinct("folded"))
    members = F.transform("members", lambda m, slot: F.struct(
        m.doc_id.alias("doc_id"), m.leaf.alias("leaf"),
        F.array_position("folds", F.col("folded")[slot]).cast("int").alias("fold")))
    families = keep(runs.select("tree", F.lit(1).alias("level"), "place", "peers", "folds",
                                digest.alias("digest"), members.alias("members")), "manifest_runs")
    nodes = families.select("tree", "level", "place", "peers", "digest",
                            F.lit(None).cast("array<string>").alias("children"))
    upper = _upper_levels(nodes, 1)
    every = nodes if upper is None else nodes.unionByName(upper)
    subroots = _placed(every.where("peers = 1").select(
        F.lit(TOP).alias("tree"), F.col("tree").alias("source_tree"), "digest"), ["source_tree"])
    top = _upper_levels(subroots, 0)
    subroots = subroots.select(F.col("source_tree").alias("tree"), "place", "peers")
    upper = [level for level in (upper, top) if level is not None]
    stored = upper[0] if upper else every.limit(0)
    for level in upper[1:]:
        stored = stored.unionByName(level)
    return _linked(families, subroots), keep(_linked(stored, subroots), "manifest_nodes")


def prove(families: DataFrame, nodes: DataFrame) -> DataFrame:
    """Climb from every leaf to the root: ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof`` (the joined digests beside the way, from below) and ``folded_root``,
    to which the record of today leads."""
    spark = families.sparkSession
    climbed = families.select("id", "members").join(
        spark.sql(CLIMB_SQL, families=families, nodes=nodes), "id")

    def proved(member: Column, slot: Column) -> Column:
        beside = F.concat(F.slice("leaves", F.lit(1), slot), F.slice("leaves", slot + 2, F.size("leaves")))
        return F.struct(member.doc_id.alias("doc_id"), member.leaf.alias("leaf"),
                        F.concat(F.array_join(beside, ""), "siblings").alias("proof"),
                        F.col("folds")[member.fold - 1].alias("folded_root"))

    rows = climbed.withColumn("leaves", F.transform("members", lambda m: m.leaf))
    return rows.select("subroot", "root", F.inline(F.transform("members", proved)))


def audit(documents: DataFrame) -> DataFrame:
    """Build the tree over ``documents`` and check each against it with its
    ``found_text``, the text as it is today.

    Any field may be NULL, which differs from an empty one.  An empty table gives no
    rows.  Proofs are given as digests.
    """
    fields = [F.col(name) for name in FIELDS]
    rows = documents.select("*", leaf_digest(*fields).alias("_leaf"))
    found = F.when(F.col("text").eqNullSafe(F.col("found_text")), F.col("_leaf")).otherwise(
        leaf_digest(*fields[:-1], F.col("found_text")))
    leaves = keep(rows.select("doc_id", "source", F.col("_leaf").alias("leaf"), found.alias("found")),
                  "manifest_leaves")
    families, nodes = build(leaves)
    spark = documents.sparkSession
    # A climb has as many rows as the tree has runs and levels, which grow with the documents.
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return keep(prove(families, nodes).select(
            "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified")), "manifest_proofs")
    finally:
        spark.conf.set(limit, before)
