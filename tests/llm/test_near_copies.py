import random
import re

from sentibar.llm import near_copies


def expected(texts, words, percent):
    """Components by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(words, len(found))
        sets[i] = {tuple(found[j:j + k]) for j in range(len(found) - k + 1)} if found else set()
    label = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if j < i and sets[i] and label[i] != label[j]:
                both = len(sets[i] & sets[j])
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    low, high = sorted((label[i], label[j]))
                    label = {d: low if x == high else x for d, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


def test_components_equal_all_pairs(spark):
    # All texts below are made up for the test.
    random.seed(6)
    word = lambda: random.choice("ab") + str(random.randrange(3000))
    texts = {}
    for size in (12, 40, 150):
        for _ in range(4):
            base = [word() for _ in range(size)]
            chain = list(base)
            for _ in range(25):
                edited = list(base)
                for _ in range(random.randint(0, size // 10)):
                    edited[random.randrange(size)] = word()
                texts[len(texts)] = " ".join(edited)
                chain[random.randrange(size)] = word()  # alike to its neighbours only
                texts[len(texts)] = "\t".join(chain).upper()
    for odd in [None, "", " \n", "one", "ONE ", "one two", "\x1c", None, "é É", "é é"] + ["x y z"] * 30:
        texts[len(texts)] = odd
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n int")
    rows = near_copies.group_copies(df.repartition(5), words=2).collect()
    want = expected(texts, 2, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(texts)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies.group_copies(df).count() == 0
