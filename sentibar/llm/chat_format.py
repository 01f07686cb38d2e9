"""Conversations as single training texts, with the parts a model learns from.

Turns are collected by conversation and sorted, neighbours of one role become
one block, and blocks are joined, all by Spark expressions.  Replies of the
assistant are written ``<s>text</s>``; every other block is written
``[INST]role<sep>text[/INST]``.  Turns merged into one block stay apart by
``<sep>``, so a text can be read back turn by turn.

A control string that stands in a turn itself gets a backslash after its first
character (one more if it has some already), which takes its meaning; reading
back removes it.  Other text stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"
NEXT = "<sep>"
_CONTROL = r"/?INST\]|/?s>|sep>"


def escape(text: Column) -> Column:
    """``text`` in which no control string of the format is left."""
    return F.regexp_replace(text, F.lit(rf"([\[<])(\\*+(?:{_CONTROL}))"), F.lit(r"$1\\$2"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, F.lit(rf"([\[<])\\(\\*+(?:{_CONTROL}))"), F.lit("$1$2"))


def merge_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``blocks``: role and texts of neighbouring turns with one role."""
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    opens = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (
        F.col("turns")[i].role != F.get("turns", i - 1).role))
    rows = rows.withColumn("opens", opens)

    def block(first: Column, number: Column) -> Column:
        end = F.coalesce(F.get("opens", number + 1), F.size("turns"))
        held = F.slice("turns", first + 1, end - first)
        return F.struct(F.col("turns")[first].role.alias("role"),
                        F.transform(held, lambda turn: turn.text).alias("texts"))

    return rows.select("conv_id", F.transform("opens", block).alias("blocks"))


def _piece(text: Column | str, learnt: bool) -> Column:
    text = F.lit(text) if isinstance(text, str) else text
    return F.struct(text.alias("text"), F.lit(learnt).alias("learnt"))


def _pieces(block: Column) -> Column:
    texts = F.transform(block.texts, escape)
    asked = _piece(F.concat(F.lit("[INST]"), escape(block.role), F.lit(NEXT),
                            F.array_join(texts, NEXT), F.lit("[/INST]")), False)
    replies = F.transform(texts, lambda text, i: F.array(
        _piece(F.when(i == 0, "<s>").otherwise(NEXT), False), _piece(text, True)))
    reply = F.concat(F.flatten(replies), F.array(_piece("</s>", False)))
    return F.when(block.role == LEARNT_ROLE, reply).otherwise(F.array(asked))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, its ``formatted`` text and the same text in ``pieces``, of which
    a model learns those marked ``learnt``: exactly the assistant's texts.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn`` (NULL first), then role and text;
    a repeated row is a turn of its own.  NULL roles and texts count as empty,
    NULL ids as one conversation.  One conversation must fit into a row.
    """
    merged = merge_turns(turns)
    pieces = merged.select("conv_id", F.flatten(F.transform("blocks", _pieces)).alias("pieces"))
    text = F.array_join(F.transform("pieces", lambda piece: piece.text), "")
    return pieces.select("conv_id", text.alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn in a formatted text, in order."""

    def turns(block: Column) -> Column:
        reply = F.endswith(block, F.lit("</s>"))
        end = F.length(block) - F.when(reply, len("</s>")).otherwise(len("[/INST]"))
        parts = F.split(F.substring(block, F.lit(1), end), NEXT)
        role = F.when(reply, LEARNT_ROLE).otherwise(unescape(parts[0]))
        texts = F.when(reply, parts).otherwise(F.slice(parts, 2, F.size(parts)))
        return F.transform(texts, lambda text: F.struct(role.alias("role"),
                                                        unescape(text).alias("text")))

    blocks = F.split(formatted, r"\[INST\]|<s>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: the number and digest
    of their turns, length and digest of what is learnt, and the formatted length.

    Digests tell whether two corpora formatted in different places are equal.
    """
    made = format_conversations(turns)
    learnt = F.transform(F.filter("pieces", lambda piece: piece.learnt),
                         lambda piece: unescape(piece.text))
    read = made.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                       F.array_join(learnt, "").alias("learnt"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
