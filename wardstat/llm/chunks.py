"""Comparing hashed keys of a whole corpus, chunk by chunk.

Documents are dealt into chunks by ranges of their id.  Each chunk sends its
distinct keys, packed into arrays, to buckets chosen by hash; a bucket compares
the arrays of all chunks and answers with one bit per key.  A key that very many
documents share is one entry per chunk, so it never makes a bucket large, and
answers cost an eighth of a byte per key.  Chunks compute the same keys again
when the answer comes, which is cheaper than moving them twice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = "bucket int, chunk int, keys binary, flags binary"
ANSWERS = "bucket int, chunk int, bits binary"

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)  # of the base and of its inverse, as far as needed so far


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs values[start:end]: equal runs have equal hashes wherever they lie."""
    global _powers
    if _powers.shape[1] <= len(values):
        n = max(1 << 16, 2 * len(values))
        steps = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        _powers = np.concatenate((np.ones((2, 1), np.uint64), np.cumprod(np.repeat(steps, n, 1), axis=1)), axis=1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers[0, :len(values)])))
    return mix((sums[ends] - sums[starts]) * _powers[1, starts])


def hash_words(texts: list[str | None], block: int = 1 << 18,
               fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and how many words each text has.

    Words are runs of characters other than space and the ASCII controls 9 to 13;
    ``fold_case`` takes A to Z as a to z.
    """
    parts, counts, held, size = [], [], [], 0

    def close() -> None:
        nonlocal held, size
        data = np.frombuffer(b"\n".join(held) + b"\n", np.uint8)
        solid = np.concatenate(([False], ~_SPACE[data]))
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        starts, ends = edges[::2], edges[1::2]
        bounds = np.cumsum([len(x) + 1 for x in held])
        parts.append(_runs(_BYTES[data], starts, ends))
        counts.append(np.diff(np.searchsorted(starts, bounds), prepend=0))
        held, size = [], 0

    owners = []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        data = data.lower() if fold_case else data
        while data:
            cut = len(data)
            if cut > block:  # a long text goes on in the next block, from a space on
                cut = next((p for p in range(block, len(data)) if _SPACE[data[p]]), len(data))
            held.append(data[:cut])
            owners.append(i)
            size += cut
            data = data[cut:]
            if size >= block:
                close()
    if held:
        close()
    if not parts:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    words = np.bincount(owners, np.concatenate(counts), len(texts)).astype(np.int64)
    return np.concatenate(parts), words


def hash_windows(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text, and where they start."""
    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.flatnonzero(np.arange(len(words)) + width <= ends)
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), 1 << 18):
        s = starts[at:at + (1 << 18)]
        low = s[0]
        out[at:at + len(s)] = _runs(words[low:s[-1] + width], s - low, s - low + width)
    return out, starts


def in_chunks(documents: DataFrame, id_column: str, text_column: str,
              chunk_bytes: int = 8 << 20) -> tuple[DataFrame, int]:
    """The documents with their ``_chunk``, numbered in the order of their ids
    (null first), and the number of chunks."""
    size, rows = documents.agg(F.sum(F.octet_length(text_column)), F.count("*")).first()
    chunks = max(1, min(rows, (size or 0) // chunk_bytes + 1))
    bounds = documents.agg(F.percentile_approx(
        id_column, F.array(*(F.lit((i + 1) / chunks) for i in range(chunks - 1))), 100 * chunks)).first()[0] \
        if chunks > 1 else []
    edges = [int(bound) for bound in bounds or []]
    known = F.col(id_column).try_cast("long")
    # a binary search for the number of smaller edges; in SQL, so that a task needs no second Python worker for it
    chunk = F.aggregate(
        F.array(*(F.lit(1 << i) for i in reversed(range(len(edges).bit_length())))).cast("array<int>"), F.lit(0),
        lambda low, step: F.when(F.get(F.lit(edges).cast("array<long>"), low + step - 1) < known, low + step)
        .otherwise(low))
    return documents.withColumn("_chunk", chunk), chunks


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bucket = (keys >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def send_keys(chunk: int, keys: np.ndarray, flags: np.ndarray, buckets: int, dtype: str) -> pa.Table:
    """Rows of ``KEYS`` for distinct, sorted keys of one chunk.  A narrower dtype
    keeps the low bits only: smaller, at the price of rare false matches."""
    order, bounds = _by_bucket(keys, buckets)
    keys, flags = keys[order].astype(dtype), flags[order].astype(np.uint8)
    some = np.flatnonzero(np.diff(bounds))
    cut = lambda x: [x[bounds[b]:bounds[b + 1]].tobytes() for b in some]
    return pa.table({"bucket": pa.array(some, pa.int32()), "chunk": pa.array([chunk] * len(some), pa.int32()),
                     "keys": pa.array(cut(keys), pa.binary()), "flags": pa.array(cut(flags), pa.binary())})


def answer_keys(sent: DataFrame, dtype: str, rule: Callable[..., np.ndarray]) -> DataFrame:
    """One bit per sent key (``ANSWERS``).  ``rule`` gets, for the keys of a
    bucket in sorted order, where each run of equal keys starts, and every
    entry's run, chunk and flags."""
    def answer(rows: pa.Table) -> pa.Table:
        sizes = [len(f.as_py()) for f in rows["flags"]]
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), dtype)
        flags = np.frombuffer(b"".join(rows["flags"].to_pylist()), np.uint8)
        chunks = np.repeat(rows["chunk"].to_numpy(), sizes)
        order = np.argsort(keys, kind="stable")
        new = np.concatenate(([True], keys[order[1:]] != keys[order[:-1]]))
        bits = np.empty(len(keys), bool)
        bits[order] = rule(np.flatnonzero(new), np.cumsum(new) - 1, chunks[order], flags[order])
        packed = [np.packbits(x).tobytes() for x in np.split(bits, np.cumsum(sizes)[:-1])]
        return pa.table({"bucket": rows["bucket"], "chunk": rows["chunk"], "bits": pa.array(packed, pa.binary())})

    return sent.groupBy("bucket").applyInArrow(answer, ANSWERS)


def read_answers(answers: pa.Table, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The answered bit of each key that :func:`send_keys` sent for this chunk."""
    order, bounds = _by_bucket(keys, buckets)
    out = np.zeros(len(keys), bool)
    for bucket, bits in zip(answers["bucket"].to_pylist(), answers["bits"].to_pylist()):
        where = order[bounds[bucket]:bounds[bucket + 1]]
        out[where] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(where)).astype(bool)
    return out
