"""Stretches of text in which the same words keep coming round.

A run is a stretch of at least six words that repeats its first ``period`` words
at least four times, as far as that goes on.  Every word of a run occurs four
times in it.  So a text is split at words that occur less often; in the shorter
segments more words are too rare, and they are split again until nothing
changes.  Only what is left is compared with itself at each lag.

All texts of a batch are handled together as one array of word numbers.  A lag
is tried at every ``lag``-th word: a run holds three such places in a row, and
digests of prefixes tell whether the words there repeat.  That makes a scan of n
words take n log n steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMES = 4
SHORTEST = 6
#: Texts are handled in slices of about this many bytes; a longer text alone.
SLICE_BYTES = 4 << 20
#: Splitting ends after so many passes; the scan finds the same runs in what is left.
PASSES = 100


def segments(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` that may belong to runs, and the segment of each.
    ``ends`` holds the end of each text."""
    places = np.arange(len(words))
    segment = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    spread = int(words.max(initial=0)) + 1
    done = []
    for turn in range(PASSES):
        _, group, counts = np.unique(segment * spread + words[places], return_inverse=True,
                                     return_counts=True)
        frequent = counts[group] >= TIMES
        # Segments without a rare word are settled.
        settled = np.bincount(segment, ~frequent, minlength=1)[segment] == 0
        done.append(places[settled])
        held = frequent & ~settled
        places, segment = places[held], segment[held]
        cuts = (np.diff(places, prepend=-2) > 1) | (np.diff(segment, prepend=-1) != 0)
        segment = np.cumsum(cuts) - 1
        held = np.bincount(segment, minlength=1)[segment] >= SHORTEST
        places, segment = places[held], segment[held]
        if not len(places):
            break
    places = np.sort(np.concatenate([*done, places]))
    text = np.searchsorted(ends, places, side="right")
    cuts = (np.diff(places, prepend=-2) > 1) | (np.diff(text, prepend=-1) != 0)
    return places, np.cumsum(cuts) - 1


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of ``a`` and ``b`` are equal."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done:done + step] != b[done:done + step]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + step, step * 2
    return len(a)


def scan(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start, length and period of each run in the segments between ``starts`` and
    ``ends``, which are compared at every lag."""
    order = np.argsort(starts - ends, kind="stable")
    starts, ends = starts[order], ends[order]
    sizes = ends - starts
    longest = int(sizes[0]) if len(sizes) else 0
    # Digests of prefixes, modulo 2**64; what they claim is compared word by word.
    powers = np.full(len(words) + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    digests = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers[:-1], dtype=np.uint64)])
    covered = np.zeros(len(words), np.int64)  # how far runs over this word go
    found = []
    for lag in range(1, longest // TIMES + 1):
        held = np.searchsorted(-sizes, -max(SHORTEST, TIMES * lag), side="right")
        tries = sizes[:held] // lag - 2
        segment = np.repeat(np.arange(held), tries)
        at = starts[segment] + lag * (np.arange(len(segment)) - (np.cumsum(tries) - tries)[segment])
        repeats = ((digests[at + 2 * lag] - digests[at]) * powers[lag]
                   == digests[at + 3 * lag] - digests[at + lag])
        # Within a run of a shorter period, a multiple of it shows nothing new.
        repeats &= covered[at] < at + 3 * lag
        for place, number in zip(at[repeats].tolist(), segment[repeats].tolist()):
            if covered[place] >= place + 3 * lag:
                continue
            first, last = int(starts[number]), int(ends[number])
            start = place - _alike(words[first:place][::-1], words[first + lag:place + lag][::-1])
            end = place + lag + _alike(words[place:last - lag], words[place + lag:last])
            if end - start >= max(SHORTEST, TIMES * lag):
                found.append((start, end - start, lag))
                covered[start:end] = np.maximum(covered[start:end], end)
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, by start and period.  ``words`` holds
    the word numbers of all texts, ``ends`` where each text ends."""
    places, segment = segments(words, ends)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    runs = scan(words[places], starts, np.append(starts[1:], len(places)))
    runs[:, 0] = places[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _described(texts: pa.Array) -> pa.Array:
    """Number of words, runs and text without repetitions of each text."""
    split = pc.split_pattern_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"[\x20\x09-\x0D]+")
    strings, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(strings, "")
    strings, text = strings.filter(filled), text[filled.to_numpy(zero_copy_only=False)]
    counts = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(counts)
    runs = find_runs(strings.dictionary_encode().indices.to_numpy(), ends)
    change = np.zeros(len(strings) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text[kept], minlength=len(texts)))])
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), strings.filter(pa.array(kept))),
        pa.scalar(" ", strings.type))
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    values = [runs[:, 0] - (ends - counts)[owner], runs[:, 1], runs[:, 2]]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
    listed = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.StructArray.from_arrays([pa.array(v) for v in values], ["start", "length", "period"]))
    return pa.StructArray.from_arrays([pa.array(counts), listed, collapsed.cast(pa.string())],
                                      ["n_words", "runs", "collapsed"])


def repetitions(text: Column) -> Column:
    """The runs of a text: a struct of ``n_words``, ``runs`` (``start``, counted in
    words from 0, ``length`` and ``period``; by start, then period) and the
    ``collapsed`` text.

    Words are what white space of ASCII separates.  The collapsed text keeps the
    first period of each run and joins words by one space.  NULL, empty and blank
    texts have no words.
    """

    @F.arrow_udf("struct<n_words long, runs array<struct<start long, length long, period long>>, "
                 "collapsed string>")
    def described(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        slices = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([_described(texts[a:b]) for a, b in zip(cuts, cuts[1:])])

    return described(text)


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text of each row of
    ``documents``; other columns are ignored and repeated rows described each."""
    found = documents.select("doc_id", repetitions(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most repetitions (ties: the
    first, then the shorter period; NULL without runs) and digests of all runs and
    of the collapsed text."""
    found = repeated_stretches(documents)
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r.length / r.period).alias("order"), r.start.alias("start"), r.period.alias("period"),
        r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length",
        "most.period", F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
