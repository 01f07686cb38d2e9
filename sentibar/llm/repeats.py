"""Removing passages that an earlier document already holds, byte by byte.

Two documents share a string of ``LENGTH`` bytes exactly when their suffixes
that start in it agree.  Only few suffixes need sorting: each string is filed
under the part of it with the smallest hash (its anchor), which is the same
wherever the string stands.  Anchors seen in one document only are dropped by
their hashes.  The others' suffixes are exchanged as sorted, front-coded runs
and merged by a loser tree that never compares a known common prefix again.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar.llm.tables import keep, landed

LENGTH = 50
_PART = 20  # bytes of an anchor
_WINDOW = LENGTH - _PART + 1
_LOW = np.uint64(0xFFFFFFFF)
#: Text bytes that a task turns into one run at a time.
RUN_BYTES = 8_000_000


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and position of every anchor, with the first and last start of the
    strings filed under it."""
    if len(text) < LENGTH:
        none = np.empty(0, np.int64)
        return none.view(np.uint64), none, none, none
    x = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    parts = {1: x}
    for k in (1, 2, 4, 8):  # polynomial hashes of 2, 4, 8 and 16 bytes
        h = parts[k]
        parts[2 * k] = h[:-k] * np.uint64(pow(0x9E3779B97F4A7C15, k, 2**64)) + h[k:]
    h = parts[16][:-4] * np.uint64(pow(0x9E3779B97F4A7C15, 4, 2**64)) + parts[4][16:]
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    least = (h & ~_LOW) | np.arange(len(h), dtype=np.uint64)  # ties go to the left
    for step in (1, 2, 4, 8, _WINDOW - 16):
        least = np.minimum(least[:-step], least[step:])
    at = (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    return h[at[first]], at[first], first, last


def _sent(keys: np.ndarray) -> np.ndarray:
    """The half of each hash that is sent.  Its bucket tells more of it, and a false
    match only adds a suffix that equals no other."""
    return (keys >> np.uint64(32)).astype(np.uint32)


def _dealt(buckets: int):
    """Anchor hashes of whole batches, by bucket."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors((t.as_py() or "").encode())[0]) for t in batch["text"]]
            if not found:
                continue
            keys = np.concatenate(found)
            docs = np.repeat(np.arange(len(found), dtype=np.uint32), list(map(len, found)))
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ids = batch["doc_id"].to_numpy()
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            rows = []
            for part in np.split(order, cuts[1:]) if len(order) else []:
                own, place = np.unique(docs[part], return_inverse=True)
                rows.append((int(bucket[part[0]]), _sent(keys[part]).tobytes(), ids[own].tobytes(),
                             place.astype(np.uint16 if len(own) < 65536 else np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()),
                 *[pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2, 3)]],
                ["bucket", "keys", "ids", "places"])

    return deal


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket, each document's anchors that another document has too."""
    keys, docs = [], []
    for key, ids, places in zip(*(table[c].to_pylist() for c in ("keys", "ids", "places"))):
        keys.append(np.frombuffer(key, np.uint32))
        width = len(places) // max(1, len(keys[-1]))
        docs.append(np.frombuffer(ids, np.int64)[np.frombuffer(places, np.uint16 if width == 2 else np.uint32)])
    key, doc = np.concatenate(keys), np.concatenate(docs)
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    start = np.flatnonzero(key[1:] != key[:-1]) + 1
    sizes = np.diff(np.concatenate([[0], start, [len(key)]]))
    many = np.repeat(sizes > 1, sizes)  # a document has each of its anchors once
    key, doc = key[many], doc[many]
    order = np.argsort(doc, kind="stable")
    key, doc = key[order], doc[order]
    cuts = np.flatnonzero(np.diff(doc, prepend=doc[:1] - 1))
    return pa.table({"doc_id": pa.array(doc[cuts], pa.int64()),
                     "keys": pa.array([k.tobytes() for k in np.split(key, cuts[1:])] if len(cuts) else [],
                                      pa.binary())})


def common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def front_coded(entries: list[tuple[bytes, bytes, int, int]]) -> bytes:
    """A run of sorted entries ``suffix, before, doc_id, start``; of each suffix only
    what differs from the one before it."""
    entries.sort()
    last, prefixes, tails = b"", [], []
    for suffix, *_ in entries:
        prefixes.append(common(last, suffix, 0))
        tails.append(suffix[prefixes[-1]:])
        last = suffix
    run = pickle.dumps((prefixes, tails, *map(list, zip(*(e[1:] for e in entries)))), protocol=5)
    return zstandard.ZstdCompressor().compress(run)


def merged(runs: list[bytes]) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """Entries of front-coded runs in one order, each after the length of its common
    prefix with the last.

    The loser tree keeps, for each loser, its common prefix with the winner that
    beat it.  The longer prefix wins the next game outright; equal ones are
    compared only beyond the prefix.
    """
    streams = []
    for run in runs:
        prefixes, tails, *rest = pickle.loads(zstandard.ZstdDecompressor().decompress(run))
        streams.append(zip(prefixes, tails, *rest))
    size = 1 << max(0, len(streams) - 1).bit_length()
    now: list = [None] * size  # suffix, before, doc_id, start
    known = [-1] * size  # common prefix with the last winner; -1 when a run has ended

    def advance(i: int) -> None:
        item = next(streams[i], None) if i < len(streams) else None
        if item is None:
            now[i], known[i] = None, -1
        else:
            prefix, tail, *rest = item
            now[i] = ((now[i][0][:prefix] if now[i] else b"") + tail, *rest)
            known[i] = prefix

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = now[a][0], now[b][0]
        length = common(x, y, known[a])
        winner, loser = (a, b) if x[length:length + 1] <= y[length:length + 1] else (b, a)
        known[loser] = length
        return winner, loser

    for i in range(size):
        advance(i)
    losers, round_ = [0] * size, list(range(size))
    at = size // 2
    while len(round_) > 1:
        games = [play(round_[j], round_[j + 1]) for j in range(0, len(round_), 2)]
        losers[at:at + len(games)] = [g[1] for g in games]
        round_, at = [g[0] for g in games], at // 2
    winner = round_[0]
    while known[winner] >= 0:
        yield (known[winner], *now[winner])
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _repeated(group: list[tuple[bytes, bytes, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``doc_id, start, end`` of strings that a smaller document of the group has."""
    if len(group) < 2:
        return
    smallest: dict[bytes, int] = {}
    texts: dict[tuple[bytes, bytes], int] = {}
    for suffix, before, doc, _ in group:
        texts[suffix, before] = min(doc, texts.get((suffix, before), doc))
    if len(texts) == 1:
        (least,) = texts.values()
        yield from ((doc, start, start + len(before) + len(suffix))
                    for suffix, before, doc, start in group if doc > least)
        return
    for (suffix, before), doc in texts.items():
        text = before + suffix
        for i in range(len(text) - LENGTH + 1):
            string = text[i:i + LENGTH]
            smallest[string] = min(doc, smallest.get(string, doc))
    for suffix, before, doc, start in group:
        text, since = before + suffix, None
        for i in range(len(text) - LENGTH + 2):
            if i <= len(text) - LENGTH and smallest[text[i:i + LENGTH]] < doc:
                since = i if since is None else since
            elif since is not None:
                yield doc, start + since, start + i - 1 + LENGTH
                since = None


def _spans(table: pa.Table) -> pa.Table:
    """Merge one bucket's runs and give the repeated spans of its documents."""
    found: dict[int, list[int]] = {}
    group: list[tuple[bytes, bytes, int, int]] = []

    def close() -> None:
        for doc, start, end in _repeated(group):
            found.setdefault(doc, []).extend((start, end))
        group.clear()

    for prefix, *entry in merged(table["run"].to_pylist()):
        if prefix < _PART:
            close()
        group.append(tuple(entry))
    close()
    return pa.table({"doc_id": pa.array(list(found), pa.int64()),
                     "spans": pa.array(list(found.values()), pa.list_(pa.int64()))})


def _runs(buckets: int):
    """Front-coded runs of the suffixes at shared anchors, by bucket."""

    def emit(held: dict[int, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.int64()), pa.array(map(front_coded, held.values()), pa.binary())],
            ["bucket", "run"])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        size = 0
        for batch in batches:
            for doc, text, shared in zip(batch["doc_id"].to_pylist(), batch["text"], batch["keys"]):
                if not shared.is_valid:
                    continue
                text = text.as_py().encode()
                keys, at, first, last = anchors(text)
                wanted = np.isin(_sent(keys), np.frombuffer(b"".join(shared.as_py()), np.uint32))
                for bucket, a, low, high in zip((keys[wanted] % np.uint64(buckets)).tolist(), at[wanted].tolist(),
                                                first[wanted].tolist(), last[wanted].tolist()):
                    held.setdefault(bucket, []).append((text[a:high + LENGTH], text[low:a], doc, low))
                size += len(text)
                if size >= RUN_BYTES:
                    yield emit(held)
                    held, size = {}, 0
        if held:
            yield emit(held)

    return make


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, counts = [], [], []
    for text, lists in zip(texts, spans):
        text = (text.as_py() or "").encode()
        pieces, at, count, gone = [], 0, 0, 0
        pairs = sorted((s[i], s[i + 1]) for s in lists.as_py() or () for i in range(0, len(s), 2))
        for start, end in pairs:
            if start > at or not count:
                pieces.append(text[at:start])
                count, gone, at = count + 1, gone + end - start, end
            elif end > at:
                gone, at = gone + end - at, end
        kept.append(b"".join(pieces) + text[at:])
        removed.append(gone)
        counts.append(count)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())],
        ["kept", "n_removed", "n_spans"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, text, kept, n_removed, n_spans``: the bytes left of every text.

    A byte goes when any string of ``LENGTH`` bytes that covers it also stands in
    a document with a smaller id; strings are judged on the texts as given.
    ``kept`` may cut a character.  NULL and short texts lose nothing.
    """
    texts = documents.select("doc_id", "text")
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = (texts.mapInArrow(_dealt(buckets), "bucket long, keys binary, ids binary, places binary")
              .groupBy("bucket").applyInArrow(_shared, "doc_id long, keys binary"))
    shared = keep(shared, "shared_anchors").groupBy("doc_id").agg(F.collect_list("keys").alias("keys"))
    # Both joins take the texts in the same way, so that Spark shuffles them once.
    spans = (texts.join(shared, "doc_id", "left").select("doc_id", "text", "keys")
             .mapInArrow(_runs(buckets), "bucket long, run binary")
             .groupBy("bucket").applyInArrow(_spans, "doc_id long, spans array<long>"))
    spans = spans.groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))
    without = F.arrow_udf(_without, "struct<kept:binary,n_removed:long,n_spans:long>")
    return (texts.join(spans, "doc_id", "left").withColumn("left", without("text", "spans"))
            .select("doc_id", "text", "left.*"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of the
    rest, to check a cleaned corpus against."""
    found = remove_repeats(landed(spark, folder, "documents"))
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
