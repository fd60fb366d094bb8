"""Packing tokenised documents into fixed-length training sequences.

A document is its token ids followed by one end-of-document id.  Documents
longer than a sequence are first cut into full windows; what is left of them,
and all shorter documents, are packed best-fit decreasing: from longest to
shortest, each piece goes into the open sequence whose remaining room is the
smallest that holds it, found with a segment tree over the possible room sizes.
Every task packs its own documents, so packing needs no shuffle.

A null or empty text is the end-of-document id alone.  Repeated rows are packed
each.  Of the few sequences a block leaves unfilled, the emptiest are cut up to
fill the others, so at most one sequence of a block needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.tokens import TokenEncoder

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenSequences:
    """Sequences with room left, by room, under a segment tree that finds the tightest fit."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.used[node]:
            self.used[node] = True
            node //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of ``size`` or more."""
        node = size + self.leaves
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.used[2 * node])
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.used[node] = False
            while node > 1 and not self.used[node ^ 1]:
                node //= 2
                self.used[node] = False
        return sequence, room


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Sequences as lists of indexes into ``sizes`` (each 1 to ``length``)."""
    sequences: list[list[int]] = []
    rooms = OpenSequences(length)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        sequence, room = rooms.take(sizes[i]) or (len(sequences), length)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(i)
        if room > sizes[i]:
            rooms.add(sequence, room - sizes[i])
    return sequences


def fill_up(sequences: list[list[tuple[int, int, int]]], length: int) -> list[list[tuple[int, int, int]]]:
    """Cut pieces (document, start, size) of the emptiest sequences to fill the rest, all but one at most."""
    size = lambda s: sum(n for _, _, n in s)
    short = sorted((s for s in sequences if size(s) < length), key=size)
    full = [s for s in sequences if size(s) == length]
    spare: list[tuple[int, int, int]] = []
    while short:
        target = short.pop()
        room = length - size(target)
        while room and (spare or short):
            if not spare:
                spare = short.pop(0)
            doc, start, n = spare.pop()
            target.append((doc, start, min(n, room)))
            if n > room:
                spare.append((doc, start + room, n - room))
            room -= min(n, room)
        full.append(target)
    if spare:
        full.append(spare)
    return full


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 1024, block: int = 20_000,
                   with_ids: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: the document, where the piece starts in it, its length
    and CRC-32, the document's tokens, its sequence and place there, and with
    ``with_ids`` also its ``ids`` (little-endian unsigned 32-bit integers).

    ``tokenizer`` is the path of a byte-level BPE vocabulary.  ``block`` bounds
    the documents that one task holds while it packs them; their ids stay in
    memory as arrays only until the pieces are cut.
    """
    encoder = TokenEncoder(tokenizer)
    # as text, ids keep all their digits beside null ones
    rows = documents.select(F.col(id_column).cast("string").alias("_id"), F.col(text_column).alias("_text"))
    id_type = documents.schema[id_column].dataType

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_sequence = TaskContext.get().partitionId() << 40
        names: list = []
        ids: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for name, text in zip(batch["_id"], batch["_text"]):
                names.append(name)
                ids.append(encoder.encode(text))
                held += len(ids[-1])
                if len(ids) == block or held > block * length:
                    yield (out := _pack_block(names, ids, length, next_sequence, with_ids))
                    next_sequence = int(out["sequence_id"].max()) + 1
                    names, ids, held = [], [], 0
        if ids:
            yield _pack_block(names, ids, length, next_sequence, with_ids)

    packed = rows.mapInPandas(pack, f"_id string, {PIECES}" + ", ids binary" * with_ids)
    return packed.withColumn("_id", F.col("_id").cast(id_type)).withColumnRenamed("_id", id_column)


def _pack_block(names: list, ids: list[np.ndarray], length: int, first_sequence: int,
                with_ids: bool) -> pd.DataFrame:
    sequences = [[(d, start, length)] for d, x in enumerate(ids) for start in range(0, len(x) - length + 1, length)]
    rest = [(d, len(x) - len(x) % length, len(x) % length) for d, x in enumerate(ids) if len(x) % length]
    packed = [[rest[i] for i in s] for s in best_fit_decreasing([n for _, _, n in rest], length)]
    out = []
    for sequence, pieces in enumerate(sequences + fill_up(packed, length), first_sequence):
        offset = 0
        for d, start, n in pieces:
            data = ids[d][start:start + n].astype("<u4").tobytes()
            out.append((names[d], start, n, zlib.crc32(data), len(ids[d]), sequence, offset) + (data,) * with_ids)
            offset += n
    columns = ["_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    return pd.DataFrame(out, columns=columns).astype({"_id": object})
