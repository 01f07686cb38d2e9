import hashlib
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from sentibar.llm import word_runs


def by_definition(words):
    """Runs found by trying every start and period."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            stretch = words[start:end]
            smaller = any(all(x == y for x, y in zip(stretch, stretch[p:])) for p in range(1, q))
            if end - start >= max(6, 4 * q) and not smaller:
                found.append((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def some_texts(seed, count):
    random.seed(seed)
    texts = []
    for _ in range(count):
        words = [random.choice("abcdefgh"[:random.randint(1, 8)]) for _ in range(random.randint(0, 30))]
        for _ in range(random.randint(0, 3)):
            unit = random.choices("abxyz", k=random.randint(1, 6))
            at = random.randint(0, len(words))
            words[at:at] = (unit * 8)[:random.randint(1, 8 * len(unit))]
        texts.append(words)
    return texts


def test_runs_equal_the_definition():
    texts = some_texts(1, 1500) + [["a"] * 5, ["a"] * 6, ["a"] * 400, list("ab" * 4), list("aab" * 90)]
    words = np.array([ord(w) for text in texts for w in text])
    ends = np.cumsum([len(text) for text in texts])
    got = word_runs.find_runs(words, ends)
    wanted = [(end - len(text) + s, length, q) for text, end in zip(texts, ends)
              for s, length, q in by_definition(text)]
    assert len(wanted) > 1000
    assert [tuple(r) for r in got.tolist()] == wanted


def test_documents_lose_repetitions_only(spark):
    texts = [" ".join(t) for t in some_texts(2, 200)]
    texts += [None, "", " \t\n", "one", "﻿ a a a a a a a\x0ba  a ", "ha " * 50 + "ho"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {"runs": F.lit(1), "n_words": F.lit("x"), "found": F.lit(0)})
    got = word_runs.run_digests(df.unionAll(df)).dropDuplicates().collect()
    assert len(got) == len(texts)
    for r in got:
        words = [w for w in re.split("[ \t-\r]+", texts[r.doc_id] or "") if w]
        runs = by_definition(words)
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert r.n_runs == len(runs)
        assert r.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        most = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r.start, r.length, r.period) == most
        assert r.exponent_milli == (most[1] * 1000 // most[2] if runs else None)
    assert word_runs.run_digests(df.limit(0)).count() == 0


def test_long_texts_take_seconds():
    rng = np.random.default_rng(4)
    start = time.perf_counter()
    for words in (np.zeros(300_000, int), rng.integers(0, 5, 300_000),
                  np.resize(rng.integers(0, 3, 70_000), 300_000)):
        runs = word_runs.find_runs(words, np.array([len(words)]))
        assert len(runs)
    assert runs[runs[:, 2] == 70_000].tolist() == [[0, 300_000, 70_000]]
    assert time.perf_counter() - start < 60
