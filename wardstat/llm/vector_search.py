"""Exact nearest vectors by inner product, without random access.

Vectors are compared in blocks.  In a block every component has a list of its
values in order; lists are read from the end that raises a query's score.  After
each step every row has a lower and an upper bound: what was read of it, plus
the least or the most that its unread components can add.  Rows whose upper
bound is under the k-th best lower bound are out, and once few rows are left,
their scores are resolved exactly.  Results are exact at every setting.

Vectors that are null, empty or hold a null or non-finite component take no
part, and vectors are compared with those of the same length only.  Rows with
the id of the query are not its neighbours; further rows that repeat an id are
candidates like any other.  Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantise(vector: Column, scale: int = 256) -> Column:
    """The components as floor(scale * x), or null for a vector that takes no part."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(ok & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_in_block(queries: np.ndarray, rows: np.ndarray, own: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Per query the indexes of all rows that can be among its ``k`` best; ``own`` are rows left out."""
    n = len(rows)
    if n <= 4 * k:
        return [np.delete(np.arange(n), o) for o in own]
    ranks, lists = rows.argsort(axis=0).argsort(axis=0), np.sort(rows, axis=0)
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    for depth in (n // 8, n // 4, n // 2):
        high, low = ranks >= n - depth, ranks < depth  # what was read, from the top and from the bottom
        read = (rows * high) @ up + (rows * low) @ down
        most = read + ~high @ (up * lists[n - depth][:, None]) + ~low @ (down * lists[depth - 1][:, None])
        least = read + ~high @ (up * lists[0][:, None]) + ~low @ (down * lists[-1][:, None])
        for q, o in enumerate(own):
            least[o, q] = most[o, q] = -np.inf
        bar = np.partition(least, n - k, axis=0)[n - k]
        open_rows = most >= bar
        if open_rows.sum() <= n * len(queries) // 16:
            break
    return [np.flatnonzero(open_rows[:, q] & (most[:, q] > -np.inf)) for q in range(len(queries))]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = 4_096, block_queries: int = 512,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``:
    ``query_id``, ``rank`` from 1, the row's id and its integer ``score``.

    The two sides meet block by block, so a task holds one block of each.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_column).alias("id"), quantise(F.col(vector_column)).alias("v")) \
            .where("id IS NOT NULL AND v IS NOT NULL")

    n_rows = max(1, -(-vectors.count() // block_rows))
    n_queries = max(1, -(-queries.count() // block_queries))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = prepared(queries).select("id", "v", block(n_queries).alias("q"), every(n_rows).alias("r"))
    right = prepared(vectors).select("id", "v", block(n_rows).alias("r"), every(n_queries).alias("q"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size in asked["v"].map(len).unique() if len(rows) else []:
            wanted, held = asked[asked["v"].map(len) == size], rows[rows["v"].map(len) == size]
            if held.empty:
                continue
            ids, q_ids = held["id"].to_numpy(), wanted["id"].to_numpy()
            x, q = np.stack(held["v"]).astype(float), np.stack(wanted["v"]).astype(float)
            for start in range(0, len(q), 128):
                own = [np.flatnonzero(ids == i) for i in q_ids[start:start + 128]]
                for j, near in enumerate(nearest_in_block(q[start:start + 128], x, own, k), start):
                    scores = x[near] @ q[j]
                    best = np.lexsort((ids[near], -scores))[:k]
                    out += zip([q_ids[j]] * len(best), ids[near][best], scores[best].astype(np.int64))
        return pd.DataFrame(out, columns=["query_id", id_column, "score"])

    id_type = vectors.schema[id_column].dataType.simpleString()
    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")) \
        .applyInPandas(search, f"query_id {id_type}, {id_column} {id_type}, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", id_column, "score")
