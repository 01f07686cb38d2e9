import random

from sentibar.llm import repeats


def expected(texts):
    """Bytes left and number of removed runs, from all strings of all texts."""
    first = {}
    for doc in sorted(texts):
        text = (texts[doc] or "").encode()
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], doc)
    out = {}
    for doc, text in texts.items():
        text = (text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (bytes(b for b, g in zip(text, gone) if not g), sum(gone), runs)
    return out


def test_equals_comparing_all_strings(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").limit(300).collect()
    texts = {r.doc_id: r.text for r in rows}
    # Texts below are made up for the test.
    random.seed(9)
    passage = "".join(random.choice("abcdé ") for _ in range(60))
    for text in [None, "", "a" * 49, "a" * 50, "a" * 400, "b" + "a" * 51 + "c", "ab" * 90, "ba" * 40]:
        texts[5000 + len(texts)] = text
    for size in range(44, 60):
        texts[7000 + size] = f"{size}x{passage[:size]}y{size}" * 2
        texts[8000 + size] = f"{size}u{passage[60 - size:]}v{size}"
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.remove_repeats(df).collect()}
    want = expected(texts)
    assert {d for d in texts if got[d] != want[d]} == set() and len(got) == len(texts)
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_loser_tree_merges_runs_with_common_prefixes():
    random.seed(1)
    runs = [[(bytes(random.choices(b"ab", k=random.randint(1, 12))), b"", i, j) for j in range(40)]
            for i in range(7)]
    everything = sorted(e[0] for run in runs for e in run)
    got = list(repeats.merged([repeats.front_coded(run) for run in runs]))
    assert [g[1] for g in got] == everything
    for (_, last, *_), (prefix, suffix, *_) in zip(got, got[1:]):
        assert prefix == repeats.common(last, suffix, 0)
    assert list(repeats.merged([])) == []
