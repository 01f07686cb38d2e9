import random

from pyspark.sql import functions as F

import corpus_pipeline
from sentibar.llm.tables import keep

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BANNER = "Read more stories like this one in our weekly letter"
ENGLISH = "the of and to in is that for with was on are by this from they have not had but".split()
GERMAN = "der die und das nicht mit von ein eine auch sich dem werden auf ist wird als".split()


def made_up_documents(spark):
    """Texts made up for the test, with copies, a banner in many of them and odd rows."""
    random.seed(12)
    rows = []
    for i in range(240):
        lang, words = ("en", ENGLISH) if i % 3 else ("de", GERMAN)
        stems = [random.choice(words) + random.choice(["", "er", "ing", "st"]) for _ in range(90)]
        text = "\n".join(" ".join(stems[k:k + 15]) for k in range(0, 90, 15))
        if i % 8 == 0:
            text += "\n" + BANNER
        rows.append((i, text, lang if i % 5 else None, f"s{i % 3}" if i % 7 else None, len(text)))
    rows += [(1000 + i, rows[i][1], "en", "s1", None) for i in range(1, 20)]  # exact copies
    rows += [rows[3], rows[3]]  # repeated rows
    rows += [(2000, None, None, None, None), (2001, "", "en", "s0", 0), (2002, "12 + 34 ###", "en", "s0", 11),
             (2003, "的一是不了人我在有他这为之大来以个中上们", "en", "s0", 20)]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_stage_does_its_work(spark):
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["language", "lines", "copies", "mix", "tokens"]
    docs = made_up_documents(spark)
    columns = docs.columns

    spoken = keep(stages["language"](spark, docs, ""), "test_language")
    assert spoken.columns == columns
    left = {r.doc_id: r for r in spoken.collect()}
    assert {r.doc_id for r in docs.collect()} - set(left) == {2000, 2001, 2002, 2003}
    assert sum(left[i].lang == ("en" if i % 3 else "de") for i in range(240)) >= 235
    assert spoken.count() == docs.count() - 4  # repeated rows stay

    lines = keep(stages["lines"](spark, spoken, ""), "test_lines")
    assert lines.columns == columns and lines.count() == spoken.count()
    for r in lines.collect():
        assert r.text == left[r.doc_id].text.removesuffix("\n" + BANNER)
        assert r.n_chars == len(r.text)

    single = keep(stages["copies"](spark, lines, ""), "test_copies")
    assert single.columns == columns
    assert {r.doc_id for r in single.collect()} == set(range(240))

    mixed = keep(stages["mix"](spark, single, ""), "test_mix")
    assert mixed.columns == columns
    texts = {r.doc_id: r.text for r in single.collect()}
    assert all(texts[r.doc_id] == r.text for r in mixed.collect())
    assert {r.source for r in mixed.select("source").distinct().collect()} == {"s0", "s1", "s2", None}

    coded = stages["tokens"](spark, mixed, "")
    assert coded.count() == mixed.count()
    assert coded.where(F.size("token_ids") == 0).count() == 0


def test_stages_pass_on_empty_tables(spark):
    docs = made_up_documents(spark).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, ""), f"test_empty_{name}")
        assert docs.count() == 0


def test_whole_run(spark, small):
    coded = corpus_pipeline.run(spark, small)
    assert coded.columns == ["doc_id", "lang", "source", "token_ids"]
    assert coded.count() > 100
