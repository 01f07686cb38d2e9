"""Finding secrets in documents by patterns, through a trigram index.

A pattern that demands certain words can match only texts holding the
trigrams of those words.  The trigrams are derived from each pattern; an
inverted index of them gives every rule its candidate documents, and only
those are searched with the pattern itself.  Patterns that demand no trigram
search all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar.llm.tables import keep, landed


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret of ``kind``; a match counts when its ``group``
    has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Passwords and keys given a value, cloud access keys, long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Forms of well-known services' tokens.
SERVICE_RULES = (
    Rule("repository", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_(live|test)_[A-Za-z0-9]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

#: Matches whose positions are summed up together.
BLOCK = 100


def _grams(words: set[str]) -> frozenset[frozenset[str]]:
    return frozenset(frozenset(w[i:i + 3] for i in range(len(w) - 2)) for w in words)


def required_trigrams(pattern: str, most: int = 64) -> frozenset[frozenset[str]]:
    """Alternatives, each a set of lower-case trigrams, of which any matching text
    holds at least one completely.  Empty when the pattern demands no trigram.

    Neighbouring parts of the pattern with at most ``most`` possible strings
    are multiplied out; of several demands, the one with the longest
    shortest word is used.
    """
    demands: list[set[str]] = []

    def strings(items) -> set[str] | None:
        """All strings the parts can match, or None when they are too many."""
        now, whole = {""}, True
        for op, value in items:
            more: set[str] | None = None
            if op is ops.LITERAL:
                more = {chr(value).lower()}
            elif op is ops.IN and all(o is ops.LITERAL for o, _ in value):
                more = {chr(v).lower() for _, v in value}
            elif op is ops.SUBPATTERN:
                more = strings(value[3])
            elif op is ops.BRANCH:
                parts = [strings(part) for part in value[1]]
                more = None if None in parts else set().union(*parts)
            elif op is ops.MAX_REPEAT and value[1] == 1:
                part = strings(value[2]) if value[0] else alone(value[2])
                more = part if value[0] or part is None else part | {""}
            if more is not None and len(now) * len(more) <= most:
                now = {a + b for a, b in product(now, more)}
                continue
            demands.append(now)
            now, whole = more or {""}, False
        if not whole:
            demands.append(now)
        return now if whole else None

    def alone(items) -> set[str] | None:
        """As ``strings``, for a part that may be absent: it demands nothing."""
        before = len(demands)
        found = strings(items)
        del demands[before:]
        return found

    # Inside an alternation a demand holds for one branch only, so it is read
    # from the outermost sequence alone.
    def outer(items) -> None:
        now = {""}
        for item in items:
            before = len(demands)
            more = strings([item])
            del demands[before:]
            if more is not None and len(now) * len(more) <= most:
                now = {a + b for a, b in product(now, more)}
            else:
                demands.append(now)
                now = more or {""}
        demands.append(now)

    outer(_parser.parse(pattern))
    best = max(demands, key=lambda words: min(map(len, words)))
    return _grams(best) if min(map(len, best)) >= 3 else frozenset()


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index ``trigram, doc_id`` of lower-cased texts, for ``trigrams``."""
    lowered = documents.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(g)), F.lit(g))
                                     for g in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` with the ``kinds`` of the rules whose trigrams the text holds."""
    needs = {rule.kind: sorted(map(sorted, required_trigrams(rule.pattern))) for rule in rules}
    trigrams = sorted({gram for words in needs.values() for word in words for gram in word})
    index = keep(postings(documents, trigrams), "trigram_index")
    # A set, as rows may be repeated.
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[
        F.when(reduce(or_, [F.size(F.array_except(F.array(*map(F.lit, word)), "held")) == 0
                            for word in words]), F.lit(kind)) for kind, words in needs.items()]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, no: int) -> Column:
    """Positions of a rule's matches: lengths of matches and of what lies between
    them, summed up from the start of the text.

    Sums go through blocks of matches, since a list is copied whenever it grows.
    """
    pattern = F.lit(rule.pattern)
    sizes = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)),
                       F.regexp_extract_all(text, pattern, F.lit(rule.group)),
                       lambda whole, value: F.struct(F.length(whole).alias("size"),
                                                     F.length(value).alias("value")))
    steps = F.zip_with(F.split(text, rule.pattern, -1), sizes, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.coalesce(match["size"], F.lit(0)).alias("size"),
        match["value"].alias("value")))
    none = F.array().cast("array<struct<start:int,no:int,end:int,kind:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["size"]
        span = F.struct(start.alias("start"), F.lit(no).alias("no"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["value"] >= rule.least, F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def block_spans(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), none.alias("spans")), step,
                           lambda state: state["spans"])

    def located(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(
            block, F.lit(0), lambda sum_, x: sum_ + x["gap"] + x["size"]))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda so_far, length: F.concat(
            so_far, F.array(F.element_at(so_far, -1) + length)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), block_spans))

    # Arrays of one element give their element a name, so that it is worked out once.
    found = F.transform(F.array(steps), lambda all_: F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)), lambda first: F.slice(all_, first, BLOCK)))
    found = F.flatten(F.transform(found, located))
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES,
                 ) -> DataFrame:
    """``doc_id, text, secrets``: an array of ``start, no, end, kind`` (code points,
    end exclusive) ordered by start, then by the rule's place in ``rules``.

    Matches of one rule don't overlap, those of different rules may.  NULL and
    empty texts hold none.  Kinds must differ.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = tuple(rule for rule in rules if required_trigrams(rule.pattern))
    if indexed:
        texts = texts.join(candidates(texts, indexed), "doc_id", "left")
    text, found = F.col("text"), []
    for no, rule in enumerate(rules):
        spans = _spans(text, rule, no)
        found.append(F.when(F.array_contains("kinds", rule.kind), spans) if rule in indexed else spans)
    lists = F.array_compact(F.array(*found))
    return texts.select("doc_id", "text", F.array_sort(F.flatten(lists)).alias("secrets"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, and how many of each basic kind, so that
    texts can be masked or left out before training."""
    found = find_secrets(landed(spark, folder, "documents")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["no"] < len(BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, rule.kind))).cast("long")
              .alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"))
