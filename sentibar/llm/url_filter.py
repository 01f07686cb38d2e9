"""Accepting or blocking page addresses by rules and by how they are spelt.

Rules decide the hosts and paths they name.  Two character models, one of the
addresses that rules accept and one of those they block, decide the rest: an
address is blocked when its characters are likelier under the second, beyond
a threshold set on addresses that neither model has seen.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentibar.llm.tables import keep, landed

#: Verdict, then host and start of the path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
         ("allow", "org/fr/"))


def _parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, else NULL."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        at = rule.index("/")
        named = (host == rule[:at]) | host.endswith(f".{rule[:at]}")
        fitting.append(F.when(named & path.startswith(rule[at:]), F.struct(
            F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def characters(addresses: DataFrame, order: int) -> DataFrame:
    """One row per character of ``spelling``: ``seq0`` is the character, ``seq1``
    it with the one before, up to ``order`` before.  Digits count as one sign."""
    spelt = F.concat(F.lit("^" * order), F.regexp_replace("spelling", "[0-9]", "0"), F.lit("$"))
    at = F.explode(F.sequence(F.lit(order + 1), F.length("spelt"))).alias("at")
    return (addresses.withColumn("spelt", spelt).select("*", at)
            .select("*", *[F.substring("spelt", F.col("at") - k, F.lit(k + 1)).alias(f"seq{k}")
                           for k in range(order + 1)])
            .drop("spelt", "spelling", "at"))


def fit(labelled: DataFrame, order: int = 3, weight: float = 2.0) -> DataFrame:
    """Log-likelihood differences by character sequence: ``length, sequence, gain``.

    ``labelled`` has ``spelling`` and ``verdict``.  Probabilities of a character
    after its predecessors are smoothed towards those after one predecessor
    less, which count as ``weight`` observations.  ``gain`` is positive for
    sequences typical of blocked addresses.
    """
    blocked = F.col("verdict") == "block"
    seen = characters(labelled.select("spelling", "verdict"), order)
    # One row for each pair of a sequence and its length, counted before the shuffle.
    counted = keep(seen.groupBy(f"seq{order}").agg(
        F.count_if(blocked).alias("block"), F.count_if(~blocked).alias("allow")), "url_sequences")
    shorter, tables = None, []
    for k in range(order + 1):
        sequence = F.substring(f"seq{order}", order - k + 1, k + 1)
        rows = (counted.groupBy(sequence.alias("sequence"))
                .agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"))
                .withColumn("before", F.substring("sequence", 1, k)))
        start = Window.partitionBy("before")
        rows = rows.withColumns({f"all_{c}": F.sum(c).over(start) for c in ("block", "allow")})
        if shorter is None:
            rows = rows.withColumns({f"less_{c}": F.lit(1 / 256) for c in ("block", "allow")})
        else:
            rows = rows.withColumn("end", F.substring("sequence", 2, k)).join(
                shorter.select(F.col("sequence").alias("end"), F.col("p_block").alias("less_block"),
                               F.col("p_allow").alias("less_allow")), "end")
        shorter = rows.select("sequence", "block", "allow", *[
            ((F.col(c) + weight * F.col(f"less_{c}")) / (F.col(f"all_{c}") + weight)).alias(f"p_{c}")
            for c in ("block", "allow")])
        gain = F.log("p_block") - F.log("p_allow")
        tables.append(shorter.select(F.lit(k).alias("length"), "sequence", gain.alias("gain")))
    model = tables[0]
    for table in tables[1:]:
        model = model.unionAll(table)
    return keep(model, "url_model")


def score(addresses: DataFrame, model: DataFrame, order: int = 3) -> DataFrame:
    """``page_id, likeness``: mean gain per character, each taken from the longest
    known sequence that ends there.  Gains are looked up once for every different
    sequence of the addresses."""
    longest = f"seq{order}"
    rows = characters(addresses.select("page_id", "spelling"), order).select("page_id", longest)
    gains = rows.select(longest).distinct()
    for k in range(order + 1):
        table = model.where(F.col("length") == k).select(
            F.col("sequence").alias(f"end{k}"), F.col("gain").alias(f"gain{k}"))
        gains = gains.join(table, F.substring(longest, order - k + 1, k + 1) == F.col(f"end{k}"), "left")
    gain = F.coalesce(*[F.col(f"gain{k}") for k in reversed(range(order + 1))], F.lit(0.0))
    gains = keep(gains.select(longest, gain.alias("gain")), "url_gains")
    return rows.join(gains, longest).groupBy("page_id").agg(F.avg("gain").alias("likeness"))


def threshold(scored: DataFrame) -> float:
    """The likeness that best parts blocked from accepted addresses, by the hundred
    percentiles of either; infinite when one of them is missing."""
    steps = [i / 100 for i in range(1, 100)]
    found = {r.verdict: r.at for r in scored.groupBy("verdict").agg(
        F.percentile_approx("likeness", steps, 10_000).alias("at")).collect()}
    if not found.get("block") or not found.get("allow"):
        return float("inf")

    def errors(limit: float) -> int:
        return sum(x <= limit for x in found["block"]) + sum(x > limit for x in found["allow"])

    values = sorted({*found["block"], *found["allow"]})
    limits = [(a + b) / 2 for a, b in zip(values, values[1:])] or values
    return min(limits, key=lambda limit: (errors(limit), limit))


def judge(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, likeness`` of every page's ``url``.

    The longest fitting rule decides; it fits its host and all subdomains.
    Addresses without a rule are blocked when their likeness exceeds the
    threshold.  NULL addresses and those without ``://`` are accepted, as are
    all undecided ones while rules accept none or block none.
    """
    host, path = _parts(F.col("url"))
    known = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("found", _rule(F.col("host"), F.col("path"), rules))
             .withColumn("spelling", F.concat("host", "path")))
    known = keep(known.select("page_id", "host", "path", "found.*", "spelling"), "url_rules")
    ruled = known.where("verdict is not null")
    unseen = F.pmod(F.xxhash64("spelling"), F.lit(5)) == 0
    model = fit(ruled.where(~unseen))
    scored = keep(score(known.where("spelling != ''"), model), "url_scores")
    limit = threshold(scored.join(ruled.where(unseen).select("page_id", "verdict"), "page_id"))
    verdict = F.coalesce("verdict", F.when(F.col("likeness") > limit, "block").otherwise("allow"))
    return (known.join(scored, "page_id", "left")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "likeness"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages a crawl may keep, by their addresses alone."""
    return judge(landed(spark, folder, "pages"))
