"""Near-duplicate groups by SimHash fingerprints and ball hashing.

A fingerprint has 64 bits; a bit is 1 if it is set in over half of the hashes of
a text's word shingles, repeats included.  Two fingerprints link when they
differ in at most ``radius`` bits.

Linked fingerprints meet in the middle: each emits all variants within half the
radius, and those that share a variant form a bucket.  Where the radius is odd,
one side has to go a step further.  Two fingerprints at that distance differ in
the parity of their bits, so only those of odd parity take the longer step, and
as most of the differing bits lie in one half of the fingerprint, only steps
inside a half are needed.  Any two members of a bucket of which one is within
half the radius are linked by construction, so a bucket ties all its members to
one of these and no pairs are formed.  A bucket holds no more fingerprints than
there are variants, however many documents are copies of each other.

Most fingerprints have no partner and need no variants.  Cut into ``radius`` + 4
segments, two linked ones agree in four segments at least, so only fingerprints
that share four with another one emit their variants.

Null and empty texts, and those without words, have the fingerprint zero and are
linked like any other.  Every row is a document of its own, also where ids
repeat; rows without an id are grouped but never name a group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.components import connected_components
from wardstat.session import checkpoint_root

BITS, SEED, SHINGLES_AT_ONCE = 64, 42, 1 << 16
PRINTS_PER_TASK = 4096  # each emits hundreds of variants


def simhash(text: str | None, width: int = 3) -> int:
    """The fingerprint of a text as an unsigned number.

    Words are separated by ASCII white space and A-Z are lower-cased; a text of
    fewer words than ``width`` has one shingle, its whole sequence.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts, ends = np.concatenate(([0], ends[:-1])).tolist(), (ends - 1).tolist()
    width = min(width, len(words))
    ones, n = np.zeros(BITS, np.int64), len(words) - width + 1
    for i in range(0, n, SHINGLES_AT_ONCE):
        spans = zip(starts[i:min(n, i + SHINGLES_AT_ONCE)], ends[i + width - 1:])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())


def fingerprints(text: Column, width: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, width) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _signed(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _flips(bits: range, sizes: range) -> list[int]:
    """Masks that flip any choice of ``bits``, of each of the given sizes."""
    return _signed([sum(1 << b for b in chosen) for size in sizes for chosen in combinations(bits, size)])


def _variants(prints: DataFrame, masks: list[int]) -> DataFrame:
    return prints.select("print", F.explode(F.lit(masks)).alias("mask")) \
        .select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"))


def _with_company(prints: DataFrame, radius: int) -> DataFrame:
    """The fingerprints that agree with another one in four segments."""
    edges = [BITS * i // (radius + 4) for i in range(radius + 5)]
    segments = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = _signed([sum(chosen) for chosen in combinations(segments, 4)])
    emitted = prints.select("print", F.explode(F.lit(masks)).alias("mask")) \
        .select("print", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("shared"))
    shared = emitted.groupBy("shared").agg(F.min("print").alias("low"), F.max("print").alias("high")) \
        .where("low < high").select("shared")
    return emitted.join(shared, "shared", "left_semi").select("print").distinct()


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct fingerprints in ``print``.  Every link is one of at
    most ``radius`` bits; of the links within a bucket only a star is returned.
    """
    prints = _with_company(prints, radius).checkpoint()
    prints = prints.repartition(prints.count() // PRINTS_PER_TASK + 1, "print")
    emitted = _variants(prints, _flips(range(BITS), range(radius // 2 + 1))) \
        .withColumn("near", F.col("print"))
    if radius % 2:
        half, step = BITS // 2, range(radius // 2 + 1, radius // 2 + 2)
        far = _flips(range(half), step) + _flips(range(half, BITS), step)
        emitted = emitted.unionByName(_variants(prints.where(F.bit_count("print") % 2 == 1), far),
                                      allowMissingColumns=True)
    buckets = emitted.groupBy("variant").agg(F.min("near").alias("a"), F.count("*").alias("members")) \
        .where("a IS NOT NULL AND members > 1").select("variant", "a")
    # variants compress so well that their size looks small enough to send to every task, which it is not
    return emitted.hint("merge").join(buckets, "variant").select("a", F.col("print").alias("b")) \
        .where("a <> b").distinct()


def group_by_fingerprint(documents: DataFrame, radius: int = 3, width: int = 3, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Per row of ``documents``: its id, its ``fingerprint`` in 16 hex digits and
    ``component_id``, the smallest id reachable by links."""
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), width).alias("print")) \
        .checkpoint()
    prints = rows.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(fingerprint_links(prints.select("print"), radius)) \
        .withColumnRenamed("id", "print")
    members = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(names, "component").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
