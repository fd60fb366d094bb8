"""Walks over previous-stay links by pointer doubling.

Each stay points at its previous stay.  Instead of one join per chain level,
every node repeatedly jumps to its pointer's pointer, so a node at distance d
from its root is resolved after ceil(log2 d) self-joins of a narrow
(id, ptr, dist) table.  Roots point at themselves with distance 0; a stay
whose parent is missing points at itself without being a root, so it and
everything below it never resolve.  Stays on a cycle never resolve either.

Every round is checkpointed to the session's reliable checkpoint folder, so
lineage stays one join deep and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.session import checkpoint_root


def _jump(state: DataFrame) -> DataFrame:
    """Every node jumps to its pointer's pointer."""
    a = state.alias("a")
    b = state.select("id", "ptr", "dist", "ptr_root").alias("b")
    return a.join(b, F.col("a.ptr") == F.col("b.id"), "inner").select(
        F.col("a.id").alias("id"),
        F.col("b.ptr").alias("ptr"),
        (F.col("a.dist") + F.col("b.dist")).alias("dist"),
        F.col("b.ptr_root").alias("ptr_root"),
        *[F.col(f"a.{c}").alias(c) for c in state.columns if c not in ("id", "ptr", "dist", "ptr_root")],
    )


def initial_state(nodes: DataFrame) -> DataFrame:
    """Pointer state from ``nodes(id, parent, parent_known, parent_is_root, ...)``.

    ``parent`` NULL marks a root, which points at itself with distance 0.
    ``parent_known`` is true when the parent is itself a node; other
    non-roots become unresolvable self-loops.  ``ptr_root`` tells whether a
    node's pointer is a root, so a node is resolved exactly when it holds.
    """
    is_root = F.col("parent").isNull()
    known = F.col("parent_known")
    ptr = F.when(is_root, F.col("id")).when(known, F.col("parent")).otherwise(F.col("id"))
    extra = [c for c in nodes.columns if c not in ("id", "parent", "parent_known", "parent_is_root")]
    return nodes.select(
        "id",
        ptr.alias("ptr"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        (is_root | (known & F.col("parent_is_root"))).alias("ptr_root"),
        *extra,
    )


def resolve_roots(state: DataFrame, max_distance: int | None = None) -> DataFrame:
    """Jump until every resolvable node points at its root.

    After t rounds every node within 2^t links of its root points at it.
    With ``max_distance`` only nodes within that many links are needed, so
    the number of rounds is fixed at ceil(log2(max_distance)).  Without it,
    rounds continue until the count of unresolved nodes stops falling, which
    happens once only cycle-bound nodes are left.

    Returns the resolved nodes with ``ptr`` = root and ``dist`` = links to it.
    """
    spark = state.sparkSession
    checkpoint_root(spark)
    current = state
    if max_distance is not None:
        rounds = (max_distance - 1).bit_length() if max_distance >= 1 else 0
        for _ in range(rounds):
            current = _jump(current).checkpoint(eager=True)
        return current.filter(F.col("ptr_root") & (F.col("dist") <= max_distance)).drop("ptr_root")
    unresolved = current.filter(~F.col("ptr_root")).count()
    while unresolved:
        current = _jump(current).checkpoint(eager=True)
        remaining = current.filter(~F.col("ptr_root")).count()
        if remaining == unresolved:
            break
        unresolved = remaining
    return current.filter(F.col("ptr_root")).drop("ptr_root")


def chain_walk(stays: DataFrame, parent_col: str, max_depth: int | None) -> DataFrame:
    """Depth of every stay reachable from a root through ``parent_col`` links.

    ``stays`` holds one row per admission_id.  Roots have a NULL parent.  A
    stay whose parent is not in ``stays`` is dropped with its descendants.
    Returns (admission_id, root_id, depth) with depth 1 for roots.
    """
    ids = stays.select(F.col("admission_id").alias("pid"), F.col(parent_col).isNull().alias("pid_root"))
    links = stays.select(F.col("admission_id").alias("id"), F.col(parent_col).alias("parent"))
    # most stays are roots: they skip the join, where their NULL would be one hot key
    nodes = links.filter("parent IS NOT NULL").join(ids, F.col("parent") == F.col("pid"), "left") \
        .select("id", "parent", F.col("pid").isNotNull().alias("parent_known"),
                F.coalesce(F.col("pid_root"), F.lit(False)).alias("parent_is_root")) \
        .unionByName(links.filter("parent IS NULL").select(
            "id", "parent", F.lit(False).alias("parent_known"), F.lit(False).alias("parent_is_root")))
    max_distance = None if max_depth is None else max_depth - 1
    resolved = resolve_roots(initial_state(nodes), max_distance)
    return resolved.select(
        F.col("id").alias("admission_id"),
        F.col("ptr").alias("root_id"),
        (F.col("dist") + 1).cast("int").alias("depth"),
    )
