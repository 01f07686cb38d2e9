import hashlib
import random
import time

from pyspark.sql import functions as F

from sentibar.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string"
# Turns made up for the tests; some hold the format's own control strings.
ODD = ["", "a", "</s>", r"<\/s>", r"<\\/s>", "[INST]", "[/INST] <s>", "x<sep>", "<", "[", "<\\", "s>",
       "$1 \\", "日本\n語 🙂", "/s>", "<</s>>", "[[INST]]", None]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def direct(turns):
    """Digest columns from the turns themselves, without formatting them."""
    turns = [(role or "", text or "") for role, text in turns]
    said = "".join(text for role, text in turns if role == "assistant")
    return (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(said), sha(said))


def test_every_turn_is_read_back_from_the_text(spark):
    random.seed(3)
    roles = ["user", "assistant", "assistant", "system", "[INST]", "", None]
    talks = {i: [(random.choice(roles), "".join(t or "" for t in random.choices(ODD, k=3))
                  if random.random() < 0.8 else random.choice(ODD))
                 for _ in range(random.randint(1, 7))] for i in range(300)}
    rows = [(i, k, role, text) for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    random.shuffle(rows)
    got = chat_format.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(talks)
    for r in got:
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == direct(talks[r.conv_id])


def test_blocks_and_what_is_learnt(spark):
    rows = [(1, 0, "user", "Hi"), (1, 1, "user", "there </s>"), (1, 2, "assistant", "Yes?"),
            (1, 3, "assistant", "I listen.")]
    made = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert made.formatted == r"[INST]user<sep>Hi<sep>there <\/s>[/INST]<s>Yes?<sep>I listen.</s>"
    assert "".join(p.text for p in made.pieces) == made.formatted
    assert [p.text for p in made.pieces if p.learnt] == ["Yes?", "I listen."]


def test_repeated_rows_ties_nulls_and_other_columns(spark):
    rows = [(1, None, "user", "b"), (1, None, "user", "b"), (1, 0, None, None), (1, 0, "assistant", "z"),
            (None, 5, "user", "lost")]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"turns": F.lit(1), "blocks": F.lit(2), "pieces": F.lit(3), "formatted": F.lit("x")})
    got = {r.conv_id: r for r in chat_format.conversation_digests(df).collect()}
    assert got[1][1:5] == direct([("user", "b"), ("user", "b"), ("", ""), ("assistant", "z")])
    assert got[None][1:5] == direct([("user", "lost")])
    assert chat_format.conversation_digests(df.limit(0)).count() == 0


def test_time_grows_with_the_turns(spark):
    turns = spark.range(60_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"),
        F.repeat(F.lit("word </s> "), 10).alias("text"))
    start = time.perf_counter()
    row = chat_format.conversation_digests(turns).first()
    assert row.n_turns == 60_000 and row.loss_chars == 40_000 * 100
    assert time.perf_counter() - start < 30
