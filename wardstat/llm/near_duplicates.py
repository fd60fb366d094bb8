"""Groups of documents whose sets of word shingles are nearly equal.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Candidates come from partitions of the shingle universe: documents
of a similar set size can differ in at most H shingles, so when shingles are
hashed into more than H parts, two that link agree in some of them.  Each size
band has its own H and a quarter more parts than needed, so a document can leave
out its lightest parts, which would match by chance or by one shared passage.
Two parts may be merged and indexed with their one-deletion neighbourhoods
instead; each band gets as many merged parts as make index entries plus expected
chance matches cheapest.  All candidates are then verified on the whole sets.

Documents with equal sets are one node.  Nodes are compared with the smallest
members of their parts first; whatever is not yet connected after that is
compared pair by pair, so no link is lost and groups of copies are not expanded.

A null or empty text has no shingles and links with nothing.  Rows that repeat
an id are one document, linked by any of its texts; rows without an id are
left out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.chunks import KEYS, answer_keys, hash_windows, hash_words, in_chunks, mix, read_answers, send_keys
from wardstat.llm.components import LINKS_PER_TASK, connected_components, extend_components
from wardstat.session import checkpoint_root, checkpointed

REPEATED, BINS, SAMPLES = 2, 256, 16


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted shingle hashes of each text, one after another, and how many each has.

    A text with fewer words than ``width`` has one shingle, its whole sequence.
    """
    words, counts = hash_words(texts, fold_case=True)
    hashes, starts = hash_windows(words, counts, width)
    ends = np.cumsum(counts)
    bounds = np.searchsorted(starts, np.concatenate(([0], ends)))
    sets = []
    for i, n in enumerate(counts):
        if n >= width:
            sets.append(np.unique(hashes[bounds[i]:bounds[i + 1]]))
        elif n:
            whole = np.full(1, n, np.uint64)
            for word in words[ends[i] - n:ends[i]]:
                whole = mix(whole + word)
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
    return np.concatenate(sets or [np.empty(0, np.uint64)]), np.array([len(s) for s in sets], np.int64)


def _parts(texts: pa.ChunkedArray, size: int):
    """The texts in lists of about ``size`` bytes, to keep what is computed at once small."""
    bounds = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // size
    cuts = [0, *(np.flatnonzero(np.diff(bounds)) + 1).tolist(), len(bounds)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield texts.slice(start, end - start).to_pylist()


class SizeBands:
    """Bands of set sizes such that partners lie in the same or the next band,
    with the parts and merged parts of each."""

    def __init__(self, percent: int, largest: int, documents: dict[int, int]):
        edges = [1]
        while edges[-1] <= largest:
            edges.append(100 * edges[-1] // percent + 1)
        self.edges = np.array(edges + [100 * edges[-1] // percent + 1])
        most = self.edges[1:] - 1
        differences = most * (100 - percent) // percent
        self.parts = differences + 1 + (differences + 3) // 4
        self.agreeing = self.parts - differences
        per_band = np.bincount(self.of(np.array(list(documents) or [1])), list(documents.values()) or [0],
                               len(self.parts))
        self.merged = np.array([self._allocate(int(s), int(p), int(a), n)
                                for s, p, a, n in zip(self.edges, self.parts, self.agreeing, per_band)])

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, side="right") - 1

    @staticmethod
    def _allocate(size: int, parts: int, agreeing: int, documents: float) -> int:
        """How many pairs of parts to merge: index entries against chance matches of empty parts."""
        mean = size / parts

        def cost(pairs: int) -> float:
            empty = max(0.0, (parts - 2 * pairs) * math.exp(-mean) - agreeing + 1)  # those that cannot be left out
            few = math.exp(-2 * mean) * (1 + 2 * mean)
            return documents * (parts - pairs + 2 * mean * pairs) \
                + documents ** 2 / 2 * (empty * math.exp(-mean) + pairs * few ** 2)

        return min({0, parts // 4, parts // 2}, key=cost)

    def signatures(self, sets: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index entries of each set and the number of the set that each belongs to."""
        owner, out = np.repeat(np.arange(len(sizes)), sizes), []
        value = mix(sets + np.uint64(1))
        for step in (0, 1):  # as the smaller or an equal partner, and as the larger one from the next band
            band = np.maximum(self.of(sizes) - step, 0)
            rows = sizes > 0 if step == 0 else self.of(sizes) > 0
            parts = np.where(rows, self.parts[band], 0)
            single = parts - 2 * self.merged[band] * rows
            first = np.cumsum(parts) - parts
            used = rows[owner]
            part = (sets[used] % self.parts[band][owner[used]].astype(np.uint64)).astype(np.int64)
            alone = single[owner[used]]
            part = np.where(part < alone, part, alone + (part - alone) // 2)
            sums = np.zeros(int(parts.sum()), np.uint64)
            np.add.at(sums, first[owner[used]] + part, value[used])
            holder = np.repeat(np.arange(len(sizes)), parts)
            place = np.arange(len(sums)) - first[holder]
            real = place < (single + self.merged[band])[holder]
            weight = np.bincount(first[owner[used]] + part, minlength=len(sums))
            for most in range(5):  # leave out light parts while an agreeing one must remain
                light = (place < single[holder]) & (weight <= most)
                few = np.bincount(holder[light], minlength=len(sizes)) < self.agreeing[band]
                real &= ~(light & few[holder])
            tag = lambda who, where: mix((band[who].astype(np.uint64) << np.uint64(32)) + where.astype(np.uint64))
            out.append((mix(sums[real] + tag(holder[real], place[real])), holder[real]))
            near = part >= alone
            if near.any():
                who = owner[used][near]
                less = sums[first[who] + part[near]] - value[used][near]
                out.append((mix(less + tag(who, part[near])), who))
        return np.concatenate([s for s, _ in out]), np.concatenate([w for _, w in out])


def _samples(entries: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """The smallest entry of each residue modulo ``SAMPLES`` that a row has, or null."""
    none = np.iinfo(np.int64).max
    least = np.full(n_rows * SAMPLES, none)
    np.minimum.at(least, rows * SAMPLES + entries % SAMPLES, entries)
    return pa.ListArray.from_arrays(np.arange(n_rows + 1, dtype=np.int32) * SAMPLES, pa.array(least, mask=least == none))


def _is_shared(starts, run, chunks, flags) -> np.ndarray:
    """Entries that more than one document has."""
    return ((np.diff(starts, append=len(run)) > 1) | (np.maximum.reduceat(flags, starts) == REPEATED))[run]


def group_near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id",
                          text_column: str = "text", chunk_bytes: int = 8 << 20) -> DataFrame:
    """Per document id: ``n_shingles``, ``class_id`` (the smallest id with the
    same set) and ``component_id`` (the smallest id reachable by links).

    Documents link when 100 * intersection >= ``percent`` * union of their sets
    of ``width``-word shingles.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    rows, buckets = in_chunks(texts, "id", "text", chunk_bytes)
    id_type = texts.schema["id"].dataType.simpleString()

    def digest(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                sets, sizes = shingle_sets(part["text"].to_pylist(), width)
                sums = [np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(salt)))))
                                [np.concatenate(([0], np.cumsum(sizes)))]).view(np.int64) for salt in (3, 5)]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["_chunk"], pa.array(sizes), *map(pa.array, sums)],
                    names=["id", "chunk", "n_shingles", "x", "y"])

    known = checkpointed(rows.mapInArrow(digest, f"id {id_type}, chunk int, n_shingles long, x long, y long"))
    same = ["n_shingles", "x", "y"]
    classes = known.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("id", "chunk")).alias("first"))
    sizes = {r.n_shingles: r["count"] for r in classes.groupBy("n_shingles").count().collect()}
    bands = SizeBands(percent, max(sizes, default=1), sizes)
    nodes = classes.select("first.chunk", "first.id", F.lit(None).cast("int").alias("bucket"),
                           F.lit(None).cast("binary").alias("bits"))

    def indexed(table: pa.Table, others: pa.Table):
        """Distinct index entries of a chunk's nodes, and how they belong to them."""
        pa.default_memory_pool().release_unused()  # what the chunk before took
        chosen = set(others["id"].to_pylist()) - {None}
        table = table.filter(pa.array([i in chosen for i in table["id"].to_pylist()], pa.bool_()))
        sets, lengths, entries, owner, first = [], [], [], [], 0
        for texts in _parts(table["text"], 1 << 20):
            shingles, sizes = shingle_sets(texts, width)
            signed, who = bands.signatures(shingles, sizes)
            sets.append(shingles)
            lengths.append(sizes)
            entries.append(signed)
            owner.append((who + first).astype(np.int32))
            first += len(sizes)
        if not first:
            sets, lengths, entries = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            owner = [np.empty(0, np.int32)]
        keys, number = np.unique(np.concatenate(entries), return_inverse=True)
        return table["id"], np.concatenate(sets), np.concatenate(lengths), keys, number, np.concatenate(owner)

    def send(table: pa.Table, others: pa.Table) -> pa.Table:
        _, _, _, keys, number, owner = indexed(table, others)
        low, high = np.full(len(keys), len(owner)), np.full(len(keys), -1)
        np.minimum.at(low, number, owner)
        np.maximum.at(high, number, owner)
        chunk = (table if table.num_rows else others).column("_chunk" if table.num_rows else "chunk")[0].as_py()
        return send_keys(chunk, keys, np.where(low < high, REPEATED, 0), buckets, "<u4")

    def candidates(table: pa.Table, others: pa.Table) -> pa.Table:
        ids, sets, lengths, keys, number, owner = indexed(table, others)
        answers = others.filter(pc.is_valid(others["bucket"]))
        shared = read_answers(answers, keys, buckets)[number]
        order = np.argsort(owner[shared], kind="stable")
        entries, owner = keys[number[shared]][order].view(np.int64), owner[shared][order]
        bounds, ends = np.searchsorted(owner, np.arange(len(ids) + 1)), np.cumsum(lengths)
        some = np.flatnonzero(np.diff(bounds))
        own = [sets[ends[i] - lengths[i]:ends[i]] for i in some]
        bins = [np.bincount(x.astype(np.uint8), minlength=BINS) for x in own]
        return pa.table({
            "id": ids.take(pa.array(some)), "n": pa.array(lengths[some]),
            "entries": pa.array([entries[bounds[i]:bounds[i + 1]] for i in some], pa.list_(pa.int64())),
            "samples": _samples(entries, np.searchsorted(some, owner), len(some)),
            "sketch": pa.array([np.minimum(x, 255).astype(np.uint8).tobytes() for x in bins], pa.binary()),
            "parity": pa.array([np.packbits(x & 1).view(np.int64) for x in bins], pa.list_(pa.int64())),
            "shingles": pa.array([x.tobytes() for x in own], pa.binary())})

    chunks = rows.groupBy("_chunk")
    answers = answer_keys(chunks.cogroup(nodes.groupBy("chunk")).applyInArrow(send, KEYS), "<u4", _is_shared)
    told = nodes.unionByName(answers, allowMissingColumns=True)
    found = checkpointed(chunks.cogroup(told.groupBy("chunk")).applyInArrow(
        candidates, f"id {id_type}, n long, entries array<long>, samples array<long>, sketch binary, "
                    "parity array<long>, shingles binary"))

    linked = _groups(found, percent)
    members = known.join(classes.select(*same, F.col("first.id").alias("class_id")), same, "left")
    joined = members.join(linked.select(F.col("id").alias("class_id"), "component"), "class_id", "left")
    return joined.groupBy("id").agg(
        F.max("n_shingles").alias("n_shingles"), F.coalesce(F.min("class_id"), F.col("id")).alias("class_id"),
        F.coalesce(F.min("component"), F.min("class_id"), F.col("id")).alias("component_id")) \
        .withColumnRenamed("id", id_column)


def _groups(found: DataFrame, percent: int) -> DataFrame:
    """The connected components of all verified links between candidates.

    First every node meets the smallest node that it shares most entries with,
    then the smallest node of each of its entries, then every other node of its
    entries; each time only pairs that are not connected yet are looked at.
    """
    entries = found.select("id", "n", F.explode("entries").alias("entry"))
    leaders = entries.groupBy("entry").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    stars = checkpointed(entries.join(leaders, "entry").where("a < id").groupBy("a", F.col("id").alias("b"))
                         .agg(F.count("*").alias("shared")))
    stars = stars.coalesce(stars.count() // LINKS_PER_TASK + 1)
    nearest = stars.groupBy("b").agg(F.max(F.struct("shared", "a")).alias("best")).select("best.a", "b")
    groups = connected_components(_verified(nearest, found, percent))
    of = lambda c: groups.select(F.col("id").alias(c), F.col("component").alias(f"in_{c}"))
    apart = stars.join(of("a"), "a", "left").join(of("b"), "b", "left") \
        .where("in_a IS NULL OR in_b IS NULL OR in_a <> in_b").select("a", "b").join(nearest, ["a", "b"], "left_anti")
    groups = extend_components(groups, _verified(apart, found, percent))

    rest = _apart(found, groups, percent).distinct().join(stars, ["a", "b"], "left_anti")
    return extend_components(groups, _verified(rest, found, percent))


def _apart(found: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes that share an entry, are not connected yet and may link."""
    entries = found.select("id", "n", F.explode("entries").alias("entry"))
    named = entries.join(groups, "id", "left") \
        .select("entry", "id", "n", F.coalesce("component", "id").alias("component"))
    # in an entry, all nodes outside its largest component meet all others; those inside need not meet each other
    mixed = named.groupBy("entry", "component").count().groupBy("entry") \
        .agg(F.max(F.struct("count", "component")).alias("largest"), F.count("*").alias("components")) \
        .where("components > 1").select("entry", F.col("largest.component").alias("main"))
    both = named.join(mixed, "entry").join(found.select("id", "samples", "parity"), "id")
    left = both.where("component <> main")
    right = both.select("entry", *(F.col(c).alias(f"{c}_2") for c in ("id", "n", "component", "samples", "parity")))
    # two nodes often share many entries; they meet at the first one that both have among their samples, or at all if none
    first = F.coalesce(*(F.when(F.col("samples")[i] == F.col("samples_2")[i], F.col("samples")[i]) for i in range(SAMPLES)),
                       "entry")
    # bins whose counts differ in parity hold a shingle that only one of the sets has
    bits = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_2")[i])) for i in range(BINS // 64))
    return left.join(right, "entry").where(
        ((F.col("component_2") == F.col("main")) | (F.col("component") < F.col("component_2")))
        & (100 * F.least("n", "n_2") >= percent * F.greatest("n", "n_2"))
        & ((100 + percent) * bits <= (100 - percent) * (F.col("n") + F.col("n_2")))
        & (first == F.col("entry"))) \
        .select(F.least("id", "id_2").alias("a"), F.greatest("id", "id_2").alias("b"))


def _verified(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough.

    Pairs first meet with sketches of the sets, counts of their shingles in 256
    bins.  Two sketches differ by no more than the sets do, so this drops no
    link, and whole sets move for the few pairs that remain.
    """
    @F.pandas_udf("boolean")
    def may_link(left: pd.Series, right: pd.Series, sizes: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, BINS).astype(np.int16) for x in (left, right))
        return pd.Series((100 + percent) * np.abs(a - b).sum(axis=1) <= (100 - percent) * sizes.to_numpy())

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(a: bytes, b: bytes) -> bool:
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= percent * (len(a) + len(b) - both)
        return pd.Series([one(a, b) for a, b in zip(left, right)], dtype=bool)

    def beside(rows: DataFrame, column: str) -> DataFrame:
        side = lambda c: found.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"),
                                      F.col(column).alias(f"{column}_{c}"))
        return rows.join(side("b"), "b").join(side("a"), "a")

    close = beside(pairs, "sketch").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) \
        .where(may_link("sketch_a", "sketch_b", F.col("n_a") + F.col("n_b"))).select("a", "b")
    return beside(close, "shingles").where(similar("shingles_a", "shingles_b")).select("a", "b")
