"""Token sequences written to disk in their training order.

Each task concatenates the ids of its documents, every one closed by the
end-of-document id, and cuts them into sequences of fixed length; the last one
of a task is padded with that id.  A keyed Feistel network permutes the
sequence numbers; numbers that leave their range walk on through the network
until they are back in it, so the order is one permutation of exactly that
range.  It is the same for every run that reads the same table in the same
partitions with the same key.  Shards take equal parts of
the permuted range and store their sequences back to back, so the sequence at
any slot is found by arithmetic and training can stop and resume anywhere.

A sequence number's range is bounded by the bytes of the texts (a token has one
byte at least), so numbers are known before anything is tokenised and texts are
tokenised once.  Slots count the sequences that exist, without gaps.

Null and empty texts are the end-of-document id alone.  An empty table gives no
shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.files import new_file, open_store
from wardstat.llm.tokens import END_OF_DOCUMENT, TokenEncoder

MANIFEST = "shard long, file string, sequences long, length long, dtype string"


def permute(numbers: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """Where a keyed permutation of 0 to ``size`` - 1 puts each of the numbers."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, rounds).astype(np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(33) & mask)
        return left << half | right

    out = network(np.asarray(numbers, np.uint64))
    while (outside := out >= size).any():
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def write_training_order(documents: DataFrame, tokenizer: str, folder: str, key: int, length: int = 1024,
                         shard_bytes: int = 64 << 20, text_column: str = "text") -> DataFrame:
    """Write the shards to ``folder`` and return their manifest, one row per
    shard, which is also kept there as ``manifest``.

    ``documents`` is a stored table: it is read twice, in the same partitions.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(text_column).alias("text"))
    most = texts.groupBy(F.spark_partition_id().alias("p")) \
        .agg((F.count("*") + F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).alias("n")).orderBy("p").collect()
    bounds, size = {}, 0
    for r in most:
        bounds[r.p] = size
        size += -(-r.n // length)
    encoder = TokenEncoder(tokenizer)
    dtype = "<u2" if max(encoder.ranks.values()) < 1 << 16 else "<u4"
    shards = max(1, -(-size * length * np.dtype(dtype).itemsize // (3 * shard_bytes)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = bounds.get(TaskContext.get().partitionId(), 0)
        rest = np.empty(0, np.uint32)

        def rows(ids: np.ndarray) -> pd.DataFrame:
            nonlocal number
            slots = permute(np.arange(number, number + len(ids) // length), size, key)
            number += len(slots)
            return pd.DataFrame({"shard": slots * shards // size, "slot": slots,
                                 "ids": [x.tobytes() for x in ids.astype(dtype).reshape(-1, length)]})

        for batch in batches:
            for start in range(0, len(batch), 1000):
                ids = np.concatenate([rest, *map(encoder.encode, batch["text"][start:start + 1000])])
                whole = len(ids) - len(ids) % length
                rest = ids[whole:]
                if whole:
                    yield rows(ids[:whole])
        if len(rest):
            yield rows(np.concatenate((rest, np.full(length - len(rest), END_OF_DOCUMENT, np.uint32))))

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_store(folder)
        shard, stream, done = None, None, []
        for batch in batches:
            for number, ids in zip(batch["shard"], batch["ids"]):
                if number != shard:
                    if stream:
                        stream.close()
                    shard = number
                    name, stream = new_file(files, path, f"shard-{shard:06d}")
                    done.append([shard, name, 0, length, dtype])
                stream.write(ids)
                done[-1][2] += 1
        if stream:
            stream.close()
            yield pd.DataFrame(done, columns=["shard", "file", "sequences", "length", "dtype"])

    texts.mapInPandas(cut, "shard long, slot long, ids binary").repartition(shards, "shard") \
        .sortWithinPartitions("shard", "slot").mapInPandas(store, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_training_order(spark: SparkSession, folder: str, from_slot: int = 0) -> DataFrame:
    """The sequences from a slot on: ``slot``, ``shard``, ``position`` in it and ``ids`` (little-endian).

    The manifest has one row per shard; each task reads whole shards in order.
    """
    manifest = sorted(spark.read.parquet(f"{folder}/manifest").collect(), key=lambda r: r.shard)
    firsts = np.cumsum([0] + [r.sequences for r in manifest]).tolist()
    rows = [(r.shard, r.file, r.sequences, first, r.length * np.dtype(r.dtype).itemsize)
            for r, first in zip(manifest, firsts) if first + r.sequences > from_slot]
    table = spark.createDataFrame(rows, "shard long, file string, sequences long, first long, stride long")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_store(folder)
        for batch in batches:
            for r in batch.itertuples():
                position = max(0, from_slot - r.first)
                with files.open_input_file(f"{path}/{r.file}") as stream:
                    stream.seek(position * r.stride)
                    while position < r.sequences:
                        data = stream.read(min(1000, r.sequences - position) * r.stride)
                        ids = [data[i:i + r.stride] for i in range(0, len(data), r.stride)]
                        places = np.arange(position, position + len(ids))
                        yield pd.DataFrame({"slot": r.first + places, "shard": r.shard, "position": places, "ids": ids})
                        position += len(ids)

    return table.repartition(max(1, len(rows)), "shard").mapInPandas(
        read, "slot long, shard long, position long, ids binary")
