"""Byte-level byte-pair encoding and decoding of text columns.

Spark splits each text into pre-tokens with the vocabulary's pattern; a task
then encodes every different pre-token of an Arrow batch once.  Merging works
on a linked list of byte positions and a queue of merge ranks that many
pre-tokens share, so the steps for n bytes hardly depend on how they are divided.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar.llm.tables import landed

#: Contractions, words, numbers and signs with one leading space, white space.
#: White space is the Unicode property; the engine's plain \s covers only ASCII.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
                 r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")

#: Different pre-tokens a Python worker remembers between batches.
REMEMBERED = 500_000

#: Characters of different pre-tokens that share one queue; a longer one has its own.
MERGED_TOGETHER = 500_000

#: Pre-tokens whose ids are laid end to end at a time; bounds the memory that takes.
LAID_TOGETHER = 500_000


class Vocabulary:
    """Byte strings with their merge ranks, which are also the token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        size = max(ranks.values(), default=-1) + 1
        strings = [b""] * size
        for string, rank in ranks.items():
            strings[rank] = string
        self.strings = pa.array(strings, pa.large_binary())
        self.words = [0] * (size // 256 + 1)
        self.bytes = np.array([ranks.get(bytes([x]), -1) for x in range(256)], np.int32)
        self.pairs = np.full(65536, -1, np.int32)
        for string, rank in ranks.items():
            if len(string) == 2:
                self.pairs[string[0] << 8 | string[1]] = rank
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each pre-token, as the bytes of 32-bit numbers.

        The pre-tokens, none empty, lie end to end in one linked list of
        positions and never merge with each other.  Positions wait in one
        bucket per merge rank, the leftmost last, to be taken first; a bucket is
        sorted again when its turn comes and it has grown.  A bitmap in words of 256 ranks
        marks filled buckets, and ``top`` marks filled words, so the first set
        bits give the smallest rank.  A position whose parts have been merged
        since it was queued is passed over.
        """
        data, ranks, words = b"".join(pieces), self.ranks, self.words
        n = len(data)
        begins = np.cumsum([0, *map(len, pieces)])
        codes = np.frombuffer(data, np.uint8).astype(np.int32)
        ids = self.bytes[codes]
        pairs = np.full(n, -1, np.int32)
        pairs[:-1] = self.pairs[codes[:-1] << 8 | codes[1:]]
        pairs[begins[1:] - 1] = -1
        for at, piece in zip(begins.tolist(), pieces):
            whole = ranks.get(piece)
            if whole is not None:  # one token, whatever its merges would give
                pairs[at:at + len(piece)] = -1
                ids[at:at + len(piece)] = -1
                ids[at] = whole

        order = np.argsort(pairs, kind="stable")
        order = order[np.searchsorted(pairs[order], 0):]
        found, firsts = np.unique(pairs[order], return_index=True)
        buckets = {rank: places[::-1].tolist() for rank, places in
                   zip(found.tolist(), np.split(order, firsts[1:]))}
        top = 0
        for rank in buckets:
            words[rank >> 8] |= 1 << (rank & 255)
            top |= 1 << (rank >> 8)

        border = bytearray(n + 1)  # where a pre-token begins
        np.frombuffer(border, np.uint8)[begins] = 1
        token, waiting = array("i", ids.tobytes()), array("i", pairs.tobytes())
        after, before = array("q", range(1, n + 2)), array("q", range(-1, n))
        before.append(n - 1)
        get, unsorted = ranks.get, set()
        while top:
            at = (top & -top).bit_length() - 1
            word = words[at]
            rank = at << 8 | (word & -word).bit_length() - 1
            bucket = buckets[rank]
            if rank in unsorted:
                unsorted.discard(rank)
                bucket.sort(reverse=True)
            lower = False  # whether a smaller rank has come up
            while bucket and not lower:
                i = bucket.pop()
                if waiting[i] != rank:
                    continue
                gone = after[i]
                after[i] = end = after[gone]
                before[end] = i
                token[i] = rank
                token[gone] = waiting[i] = waiting[gone] = -1
                if not border[end]:
                    new = get(data[i:after[end]])
                    if new is not None:
                        waiting[i] = new
                        if new in buckets:
                            buckets[new].append(i)
                            unsorted.add(new)
                        else:
                            buckets[new] = [i]
                            words[new >> 8] |= 1 << (new & 255)
                            top |= 1 << (new >> 8)
                        lower = new < rank
                if not border[i]:
                    i = before[i]
                    new = get(data[i:end])
                    if new is None:
                        waiting[i] = -1
                    else:
                        waiting[i] = new
                        if new in buckets:
                            buckets[new].append(i)
                            unsorted.add(new)
                        else:
                            buckets[new] = [i]
                            words[new >> 8] |= 1 << (new & 255)
                            top |= 1 << (new >> 8)
                        lower = lower or new < rank
            if not bucket:
                del buckets[rank]
                words[at] ^= 1 << (rank & 255)
                if not words[at]:
                    top ^= 1 << at
        ids = np.frombuffer(token, np.int32)
        left = ids >= 0
        ends = 4 * np.concatenate([[0], np.cumsum(left)])[begins]
        packed = ids[left].tobytes()
        return [packed[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens laid end to end, and the number of ids of each."""
        coded = pieces.dictionary_encode()
        strings = coded.dictionary.to_pylist()
        found = list(map(self.known.get, strings))
        new = [k for k, ids in enumerate(found) if ids is None]
        while new:
            size, group = 0, []
            while new and size < MERGED_TOGETHER:
                group.append(new.pop())
                size += len(strings[group[-1]])
            for k, ids in zip(group, self.merge([strings[k].encode() for k in group])):
                found[k] = ids
                if len(self.known) < REMEMBERED and len(strings[k]) <= 64:
                    self.known[strings[k]] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(found), np.int32)
        which = coded.indices.to_numpy(zero_copy_only=False)
        laid = [np.empty(0, np.int32)]
        for at in range(0, len(which), LAID_TOGETHER):
            some = which[at:at + LAID_TOGETHER]
            counts = sizes[some]
            ends = np.cumsum(counts)
            places = np.repeat(starts[some] - (ends - counts), counts)
            places += np.arange(len(places))
            laid.append(flat[places])
        return np.concatenate(laid), sizes.astype(np.int32)[which]


@lru_cache(maxsize=2)
def vocabulary(rank_lines: bytes) -> Vocabulary:
    """From lines of a base64 byte string and its rank, as in .tiktoken files."""
    pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
    return Vocabulary({base64.b64decode(string): int(rank) for string, rank in pairs})


def read_ranks(path: str) -> bytes:
    """A rank file's content.  The driver reads it; tasks get it with their code,
    so executors need no access to the path.  Its size is the vocabulary's."""
    with open(path, "rb") as file:
        return file.read()


def _merged(pieces: pa.Array, rank_lines: bytes) -> pa.Array:
    """Token ids of texts given as lists of ``pieces``."""
    ids, counts = vocabulary(rank_lines).encode(pieces.flatten())
    ends = np.concatenate([[0], np.cumsum(counts)])
    offsets = pieces.offsets.to_numpy()
    offsets = ends[offsets - offsets[0]].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))


def _joined(ids: pa.Array, rank_lines: bytes) -> pa.Array:
    """Bytes of lists of token ids."""
    strings = vocabulary(rank_lines).strings.take(ids.flatten())
    starts = np.frombuffer(strings.buffers()[1], np.int64)[:len(strings) + 1]
    data = strings.buffers()[2]
    offsets = ids.offsets.to_numpy()
    ends = starts[offsets - offsets[0]].astype(np.int32)
    made = pa.Array.from_buffers(pa.binary(), len(ids),
                                 [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])
    return made if not ids.null_count else pa.array(
        [None if x is None else y for x, y in zip(ids.to_pylist(), made.to_pylist())], pa.binary())


def _pieces(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def encode(text: Column, rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (``array<int>``) of ``text``; no special tokens.  NULL and empty
    texts give an empty array."""
    merged = F.arrow_udf(lambda pieces: _merged(pieces, rank_lines), "array<int>")
    return merged(_pieces(text, pattern))


def decode(ids: Column, rank_lines: bytes) -> Column:
    """Bytes that the token ids stand for; they need not be valid UTF-8 when ids
    were cut.  NULL gives NULL."""
    return F.arrow_udf(lambda ids: _joined(ids, rank_lines), "binary")(ids)


def encoded_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """``documents`` with ``token_ids`` and their ``decoded`` bytes; ``ranks`` is
    the path of a rank file.  Columns of those names are replaced."""
    lines = read_ranks(ranks)

    @F.arrow_udf("struct<token_ids array<int>, decoded binary>")
    def coded(pieces: pa.Array) -> pa.Array:
        ids = _merged(pieces, lines)
        return pa.StructArray.from_arrays([ids, _joined(ids, lines)], ["token_ids", "decoded"])

    # Spark copies a deterministic function to each place that uses its result.
    both = coded.asNondeterministic()(_pieces(F.col("text"), SPLIT_PATTERN))
    others = [c for c in documents.columns if c not in ("token_ids", "decoded")]
    return documents.select(*others, both.alias("_coded")).select(*others, "_coded.*")


def token_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, with the digest of the
    bytes decoded from them, to compare corpora encoded in different places.

    ``ranks`` defaults to the multilingual rank file in ``TOKENIZER_DIR``.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = landed(spark, folder, "documents").select("doc_id", "text")
    joined = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded_documents(documents, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
