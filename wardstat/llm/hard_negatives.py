"""Hard negatives for contrastive training, through a multiway hyperplane tree.

For an anchor, the nearest rows of its own label are its positives.  A hard
negative of a positive has another label and scores at most as much as the
positive, but not much less; anything closer may be a wrongly labelled positive.

All rows lie in the leaves of a tree.  A node has up to ``FANOUT`` split points
and a row goes to the subtree of the nearest, so subtrees are bounded by
hyperplanes.  Each split point keeps the range of its distances to the rows of
every sibling subtree.  A window of scores is an annulus around the anchor; by
the triangle inequality a subtree whose range for any split point misses the
annulus holds no wanted row and is left out.  The rows of the remaining leaves
are scored exactly, so results do not depend on the tree.

Inner products become distances through one more coordinate, which gives all
rows the same length.  Split points come from a bounded sample; ranges cover all
rows.  Leaves are cut into blocks of bounded size, and blocks of rows meet blocks
of anchors, so no task holds a whole leaf or all anchors.

Vectors that take no part are those of :func:`~wardstat.llm.vectors.whole_vectors`
and rows without an id or a label.  Rows with the anchor's id are never its
positives or negatives; further rows that repeat an id count each.  Higher scores
come first, ties by smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.llm.labelled import in_sample
from wardstat.llm.vectors import matrices, matrix
from wardstat.session import checkpoint_root

FANOUT, LEVELS, SAMPLE = 16, 2, 4096
BLOCK_ROWS, BLOCK_ANCHORS, ANCHORS_AT_ONCE = 16_384, 4_096, 64


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class HyperplaneTree:
    """Split points per inner node, and the ranges of their distances to the rows of each subtree.

    Inner nodes are numbered by level; node k has the children FANOUT * k + 1 and on.
    """

    length: float  # that of the longest row
    points: dict[int, np.ndarray] = field(default_factory=dict)
    least: dict[int, np.ndarray] = field(default_factory=dict)
    most: dict[int, np.ndarray] = field(default_factory=dict)

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """The rows with one more coordinate that makes them all equally long."""
        rest = self.length ** 2 - (rows.astype(float) ** 2).sum(axis=1)
        return np.column_stack((rows, np.sqrt(np.maximum(rest, 0))))

    def split(self, sample: np.ndarray, node: int = 0, level: int = 0) -> None:
        """Choose split points that lie far apart, for this node and those below it."""
        if level == LEVELS or len(sample) <= FANOUT:
            return
        chosen, away = [0], _distances(sample, sample[:1])[:, 0]
        while len(chosen) < FANOUT and away.max() > 0:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, _distances(sample, sample[chosen[-1:]])[:, 0])
        self.points[node] = sample[chosen]
        nearest = _distances(sample, self.points[node]).argmin(axis=1)
        for child in range(len(chosen)):
            self.split(sample[nearest == child], FANOUT * node + 1 + child, level + 1)

    def descend(self, rows: np.ndarray):
        """The leaf of every lifted row; yields (node, distances to its split points, child) on the way."""
        leaves, open_nodes = np.zeros(len(rows), np.int64), [0]
        while open_nodes:
            node = open_nodes.pop()
            here = np.flatnonzero(leaves == node)
            if node in self.points and len(here):
                distances = _distances(rows[here], self.points[node])
                child = distances.argmin(axis=1)
                leaves[here] = FANOUT * node + 1 + child
                open_nodes += np.unique(leaves[here]).tolist()
                yield node, distances, child
        self.leaves = leaves

    def reached(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Every leaf with the anchors for which it may hold a row at a distance from inner to outer."""
        slack, found, todo = 1e-6 * (1 + self.length), [], [(0, np.arange(len(anchors)))]
        while todo:
            node, who = todo.pop()
            if node not in self.points:
                found.append((node, who))
                continue
            away = _distances(anchors[who], self.points[node])
            low = np.maximum(away - outer[who, None], inner[who, None] - away) - slack
            high = away + outer[who, None] + slack
            for child in range(len(self.points[node])):
                meets = (self.most[node][:, child] >= low) & (self.least[node][:, child] <= high)
                if (left := who[meets.all(axis=1)]).size:
                    todo.append((FANOUT * node + 1 + child, left))
        return found


def _with_longs(rows: DataFrame, *names: str) -> T.StructType:
    """The schema of the rows with further columns of whole numbers."""
    return T.StructType([*rows.schema.fields, *(T.StructField(name, T.LongType()) for name in names)])


def _grow(rows: DataFrame) -> HyperplaneTree:
    """A tree whose split points come from a sample and whose ranges cover all rows."""
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = rows.agg(F.count("*"), F.max(squares)).first()
    tree = HyperplaneTree(float(np.sqrt(longest or 0)))
    sample = rows.where(in_sample("id", SAMPLE, total)).orderBy("id").limit(2 * SAMPLE).select("v").toArrow()
    if sample.num_rows:
        tree.split(tree.lift(matrix(sample)))

    def ranges(batches):
        seen = {}
        for _, vectors in matrices(batches):
            for node, distances, child in tree.descend(tree.lift(vectors)):
                for c in np.unique(child):
                    own = distances[child == c]
                    low, high = seen.get((node, c), (np.inf, -np.inf))
                    seen[node, c] = np.minimum(low, own.min(axis=0)), np.maximum(high, own.max(axis=0))
        out = [(node, int(c), i, float(a), float(b)) for (node, c), (low, high) in seen.items()
               for i, (a, b) in enumerate(zip(low, high))]
        yield pa.RecordBatch.from_pylist([dict(zip(("node", "child", "point", "low", "high"), r)) for r in out],
                                         pa.schema([("node", pa.int64()), ("child", pa.int64()), ("point", pa.int64()),
                                                    ("low", pa.float64()), ("high", pa.float64())]))

    for node, points in tree.points.items():
        tree.least[node] = np.full((len(points), len(points)), np.inf)
        tree.most[node] = np.full((len(points), len(points)), -np.inf)
    for r in rows.mapInArrow(ranges, "node long, child long, point long, low double, high double") \
            .groupBy("node", "child", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        tree.least[r.node][r.point, r.child], tree.most[r.node][r.point, r.child] = r.low, r.high
    return tree


def _placed(rows: DataFrame, tree: HyperplaneTree) -> tuple[DataFrame, dict[int, int]]:
    """The rows with their ``leaf`` and their ``block`` of it, and the number of blocks of each leaf."""
    def place(batches):
        for part, vectors in matrices(batches):
            for _ in tree.descend(tree.lift(vectors)):
                pass
            yield part.append_column("leaf", pa.array(tree.leaves))

    stored = rows.mapInArrow(place, _with_longs(rows, "leaf")).checkpoint()
    blocks = {r.leaf: -(-r["count"] // BLOCK_ROWS) for r in stored.groupBy("leaf").count().collect()}
    many = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair)) if blocks else F.lit(None)
    block = F.pmod(F.xxhash64("id", "v"), many[F.col("leaf")]) if blocks else F.lit(0)
    return stored.withColumn("block", block.cast("long")), blocks


def _best(scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray, k: int) -> np.ndarray:
    """The indexes of the k best wanted rows; ids ascend, so a stable sort breaks ties."""
    where = np.flatnonzero(wanted)
    if len(where) > k:
        where = where[scores[where] >= np.partition(scores[where], len(where) - k)[len(where) - k]]
    return where[np.argsort(-scores[where], kind="stable")][:k]


def _search(anchors: DataFrame, placed: DataFrame, blocks: dict[int, int], tree: HyperplaneTree, pick,
            schema: str) -> DataFrame:
    """What ``pick`` returns for every anchor and each block of rows that may hold scores in one of its windows.

    ``anchors`` has ``id``, ``label``, ``v`` and ``windows``, pairs of a lowest and a highest score.
    """
    def route(batches):
        for part, vectors in matrices(batches):
            windows = part["windows"].to_pylist()
            who = np.repeat(np.arange(len(vectors)), [len(w) for w in windows])
            low, high = np.array([w for ws in windows for w in ws], float).reshape(-1, 2).T
            lifted = np.column_stack((vectors, np.zeros(len(vectors))))[who]
            lengths = (lifted ** 2).sum(axis=1) + tree.length ** 2
            inner, outer = (np.sqrt(np.maximum(lengths - 2 * s, 0)) for s in (high, low))
            for leaf, found in tree.reached(lifted, inner, outer):
                rows = np.unique(who[found])
                for block in range(blocks.get(leaf, 0)):
                    yield part.take(pa.array(rows)).append_column("leaf", pa.array(np.full(len(rows), leaf))) \
                        .append_column("block", pa.array(np.full(len(rows), block)))

    # the keys of both sides must have the same types: equal numbers of other types go to other partitions
    slices = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    routed = anchors.mapInArrow(route, _with_longs(anchors, "leaf", "block")) \
        .withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("long"))
    every = placed.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")))

    def meet(asked: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows).astype(float)
            for start in range(0, asked.num_rows, ANCHORS_AT_ONCE):
                part = asked.slice(start, ANCHORS_AT_ONCE)
                for anchor, scores in zip(part.drop(["v"]).to_pylist(), matrix(part).astype(float) @ vectors.T):
                    out += pick(anchor, scores, ids, labels)
        names, columns = [x.split()[0] for x in schema.split(", ")], list(zip(*out))
        kinds = {"id": asked.schema.field("id").type}
        return pa.table({n: pa.array(columns[i] if columns else [], kinds.get(n.split("_")[-1], pa.int64()))
                         for i, n in enumerate(names)})

    keys = ["leaf", "block", "slice"]
    return routed.groupBy(*keys).cogroup(every.groupBy(*keys)).applyInArrow(meet, schema)


def _ranked(found: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        percent: int = 80) -> DataFrame:
    """Per anchor and positive, up to ``negatives`` rows of other labels that score from ``percent`` % of the
    positive's score up to that score: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Both tables have ``id``, ``label`` and ``v`` (see :func:`~wardstat.llm.vectors.whole_vectors`).
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.where("id IS NOT NULL AND label IS NOT NULL")
    anchors = anchors.where("id IS NOT NULL AND label IS NOT NULL")
    tree = _grow(rows)
    placed, blocks = _placed(rows, tree)
    id_type = rows.schema["id"].dataType.simpleString()

    def pick_positives(anchor, scores, ids, labels):
        near = _best(scores, ids, (labels == anchor["label"]) & (ids != anchor["id"]), positives)
        return [(anchor["id"], ids[i], int(scores[i])) for i in near]

    def pick_negatives(anchor, scores, ids, labels):
        out, other = [], (labels != anchor["label"]) & (ids != anchor["id"])
        for positive, (_, high) in zip(anchor["positives"], anchor["windows"]):
            near = _best(scores, ids, other & (100 * scores >= percent * high) & (scores <= high), negatives)
            out += [(anchor["id"], positive, ids[i], int(high), int(scores[i])) for i in near]
        return out

    def nearest(windows: DataFrame) -> DataFrame:
        found = _search(windows, placed, blocks, tree, pick_positives,
                        f"anchor_id {id_type}, positive_id {id_type}, positive_score long")
        return _ranked(found, ["anchor_id"], "positive_score", "positive_id", positives)

    # the scores near the anchor itself tell how far out its positives can lie
    own = anchors.withColumn("windows", F.array(F.array(*(F.aggregate(
        "v", F.lit(0.0), lambda total, x: total + x * x) * share for share in (0.5, 1e9)))))
    known = nearest(own).groupBy("anchor_id").agg(F.count("*").alias("n"), F.min("positive_score").alias("bar"))
    bar = F.when(F.col("n") >= positives, F.col("bar").cast("double")).otherwise(float("-inf"))
    wide = anchors.join(known.withColumnRenamed("anchor_id", "id"), "id", "left") \
        .select(*anchors.columns, F.array(F.array(bar, F.lit(float("inf")))).alias("windows"))
    chosen = nearest(wide).groupBy(F.col("anchor_id").alias("id")) \
        .agg(F.collect_list(F.struct("positive_id", F.col("positive_score").cast("double").alias("s"))).alias("p")) \
        .select("id", F.col("p.positive_id").alias("positives"),
                F.transform("p.s", lambda s: F.array(s * percent / 100, s)).alias("windows")).checkpoint()
    found = _search(anchors.join(chosen, "id"), placed, blocks, tree, pick_negatives,
                    f"anchor_id {id_type}, positive_id {id_type}, negative_id {id_type}, positive_score long, "
                    "negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
