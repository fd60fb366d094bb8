"""Removing passages that repeat across a corpus.

A word goes if it lies in a run of twenty words that also starts earlier: in a
document with a smaller id, or earlier in the same one.  Texts are judged as
they came, not by what is left of them.

Repeats are found from fixed anchors.  Every text is cut into non-overlapping
blocks of ten words, one of which lies whole inside any run of nineteen words or
more; every ten-word window of every text probes these blocks.  Hits are then
extended: all twenty-word runs around a hit are compared, and overlapping ones
that repeat join up to the maximal repeated passage.

Null and empty texts have no words.  Rows that repeat an id are taken in the
order of their texts; null ids come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.chunks import (KEYS, answer_keys, hash_windows, hash_words, in_chunks, read_answers, send_keys)

BLOCK, ALIGNED, REPEATED = 10, 1, 2


def _anchors(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct window hashes, their flags, and every window's hash number and start."""
    hashes, starts = hash_windows(words, counts, BLOCK)
    keys, number, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    flags = np.where(seen > 1, REPEATED, 0)
    flags[number[(starts - first[starts]) % BLOCK == 0]] |= ALIGNED
    return keys, flags, number, starts


def _is_anchor_hit(starts, run, chunks, flags) -> np.ndarray:
    """Windows equal to an indexed block at another place."""
    entries = np.diff(starts, append=len(run))
    union = np.bitwise_or.reduceat(flags, starts)
    return (((union & ALIGNED) > 0) & ((entries > 1) | ((union & REPEATED) > 0)))[run]


def _is_later(starts, run, chunks, flags) -> np.ndarray:
    """Runs of words that an earlier chunk holds too."""
    return chunks > np.minimum.reduceat(chunks, starts)[run]


def remove_repeated_passages(documents: DataFrame, width: int = 20, id_column: str = "doc_id",
                             text_column: str = "text", chunk_bytes: int = 8 << 20) -> DataFrame:
    """All columns of the documents, the text without its repeated words, plus
    ``n_words`` and ``n_removed``, replacing columns of those names.

    A text that loses words keeps the others joined by single spaces; any other
    text is unchanged.  ``width`` is 19 at least.
    """
    if width < 2 * BLOCK - 1:
        raise ValueError(f"a run of {width} words need not hold a whole block of {BLOCK}")
    documents = documents.drop("n_words", "n_removed")
    rows, buckets = in_chunks(documents, id_column, text_column, chunk_bytes)
    names = documents.columns
    order = [(id_column, "ascending"), (text_column, "ascending")]

    def read(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        pa.default_memory_pool().release_unused()  # what the chunk before took
        table = table.take(pc.sort_indices(table, order, null_placement="at_start"))
        return (table, *hash_words(table[text_column].to_pylist()))

    def near_hits(words, counts, answers: pa.Table) -> tuple[np.ndarray, ...]:
        """The runs of words around anchor hits: distinct hashes, each run's number, start and firstness."""
        keys, _, number, starts = _anchors(words, counts)
        hit = np.zeros(len(words) + width + 1, np.int64)
        hit[starts[read_answers(answers, keys, buckets)[number]] + 1] = 1
        hit = np.cumsum(hit)
        hashes, starts = hash_windows(words, counts, width)
        close = hit[starts + width - BLOCK + 1] > hit[starts]
        starts = starts[close]
        keys, first, number = np.unique(hashes[close], return_index=True, return_inverse=True)
        return keys, number, starts, first

    def send_anchors(table: pa.Table) -> pa.Table:
        _, words, counts = read(table)
        keys, flags, _, _ = _anchors(words, counts)
        return send_keys(table["_chunk"][0].as_py(), keys, flags, buckets, "<u4")

    def send_runs(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, words, counts = read(table)
        keys = near_hits(words, counts, answers)[0]
        return send_keys(table["_chunk"][0].as_py(), keys, np.zeros(len(keys)), buckets, "<u8")

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, words, counts = read(table)
        of = lambda step: answers.filter(pc.equal(answers["step"], step))
        keys, number, starts, first = near_hits(words, counts, of(0))
        later = read_answers(of(1), keys, buckets)[number] | (np.arange(len(starts)) != first[number])
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, starts[later], 1)
        np.add.at(edges, starts[later] + width, -1)
        gone = np.cumsum(edges)[:-1] > 0
        before = np.concatenate(([0], np.cumsum(gone)))
        ends = np.cumsum(counts)
        removed = before[ends] - before[ends - counts]
        texts = table[text_column].to_pylist()
        for i in np.flatnonzero(removed):
            held = ~gone[ends[i] - counts[i]:ends[i]]
            split = texts[i].encode("utf-8", "surrogatepass").split()
            texts[i] = b" ".join([split[k] for k in np.flatnonzero(held)]).decode("utf-8", "surrogatepass")
        columns = {c: table[c] for c in names} | {
            text_column: pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64())}
        return pa.table(columns)

    chunks = rows.groupBy("_chunk")
    anchors = answer_keys(chunks.applyInArrow(send_anchors, KEYS), "<u4", _is_anchor_hit)
    runs = answer_keys(chunks.cogroup(anchors.groupBy("chunk")).applyInArrow(send_runs, KEYS), "<u8", _is_later)
    answers = anchors.withColumn("step", F.lit(0)).unionByName(runs.withColumn("step", F.lit(1)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    return chunks.cogroup(answers.groupBy("chunk")).applyInArrow(remove, f"{fields}, n_words long, n_removed long")
