import hashlib
import random

from pyspark.sql import functions as F

from sentibar.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found_text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """Root over ``digests`` and, for each of them, the digests before and after it in
    every run on the way up."""
    ways = [[] for _ in digests]
    level = [(digest, [i]) for i, digest in enumerate(digests)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start:start + 16]
            for k, (_, held) in enumerate(run):
                for i in held:
                    ways[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((sha("".join(d for d, _ in run)), [i for _, held in run for i in held]))
        level = above
    return level[0][0], ways


def direct(rows):
    """Result columns after ``doc_id``, hashed one by one."""
    groups = {}
    for r in rows:
        groups.setdefault(r[3], []).append(
            (r[0], leaf((r[0], r[3], r[2], r[4], r[1])), leaf((r[0], r[3], r[2], r[4], r[5]))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    made = {s: tree([x[1] for x in sorted(groups[s], key=lambda x: (x[0] is not None, x))]) for s in names}
    root, tops = tree([made[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        subroot, ways = made[s]
        for (doc_id, was, found), way in zip(sorted(groups[s], key=lambda x: (x[0] is not None, x)), ways):
            folded = found
            for before, after in way + top:
                folded = sha(before + folded + after)
            out.append((doc_id, was, subroot, root, sha("".join(b + a for b, a in way + top)), folded,
                        folded == root))
    return sorted(out, key=str)


def check(spark, rows):
    got = manifest.audit(spark.createDataFrame(rows, SCHEMA).withColumns(
        {"leaf": F.lit(1), "tree": F.lit("x"), "place": F.lit(2)}))
    assert sorted(map(tuple, got.collect()), key=str) == direct(rows)


def test_proofs_equal_hashing_one_by_one(spark):
    random.seed(8)
    sizes = {"b": 700, "a": 17, "": 16, None: 33, "é/1": 1, "=x": 2} | {f"s{i}": 1 for i in range(20)}
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            n, text = len(rows), random.choice(["Text é", "", None, "x" * 2000, "UPPER"])
            found = text if n % 4 or text is None else text.lower()
            rows.append((n, text, random.choice(["en", None]), source, random.choice([3, None]), found))
    rows += rows[:40]  # repeated rows
    random.shuffle(rows)
    check(spark, rows)


def test_few_documents(spark):
    one = (5, "a", "en", "s", 1, "a")
    check(spark, [one])
    check(spark, [one, one])
    check(spark, [(i, "a", None, "s", 1, "b") for i in range(17)])
    check(spark, [(5, None, None, None, None, None), (6, "", "", "", 0, None)])
    assert manifest.audit(spark.createDataFrame([one], SCHEMA).limit(0)).count() == 0
