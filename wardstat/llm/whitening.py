"""Whitening of embeddings by shifted CholeskyQR.

Components become whole numbers, floor(scale * x), so that sums over any number
of rows and in any order are exact.  The centred rows A are then orthogonalised
in passes over the data.  A pass sums the Gram matrix of the rows as they are so
far; its triangular factor R is divided out of the rows by a triangular solve,
which leaves them closer to orthogonal.  The first factor is taken of the Gram
matrix plus a small shift, so that it exists however ill-conditioned the rows
are.  After three passes the product of the factors is the R of A = QR, and its
singular value decomposition gives the principal components and their variances
without ever squaring the condition of the data.

Only matrices of width x width numbers reach the driver.  Vectors that are null,
empty or hold a null or non-finite component take no part, nor do those whose
length is not the most common one (the longer, if two are).  Directions in which
the rows don't vary have no components, so an empty table or one with a single
distinct vector gives no rows.  Repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.vectors import matrices

PASSES = 3
EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """What was learned from ``n`` vectors: the sums of their components and, per
    principal component, its direction (a column), variance and share of all variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """The rows' coordinates on all components, each with variance 1."""
        return _centred(rows, self.n, self.sums) @ (self.directions / np.sqrt(self.variances))


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Differences from the mean, taken in whole numbers first to lose no digits."""
    return (rows * n - sums) / n


def _gram(vectors: DataFrame, width: int, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of products of all pairs of columns of the transformed rows.

    Tasks add up their own rows; the partial sums are then added row by row of the matrix.
    """
    def partial(batches):
        total = np.zeros((width, width))
        for _, rows in matrices(batches):
            rows = transform(rows)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array(list(total))], names=["i", "row"])

    def add(table: pa.Table) -> pa.Table:
        total = table["row"].combine_chunks().flatten().to_numpy().reshape(-1, width).sum(axis=0)
        return pa.table({"i": table["i"][:1], "row": pa.array([total])})

    rows = vectors.select("v").mapInArrow(partial, "i long, row array<double>") \
        .groupBy("i").applyInArrow(add, "i long, row array<double>").collect()
    total = np.zeros((width, width))
    for r in rows:
        total[r.i] = r.row
    return total


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = gram, after a shift of its diagonal relative to each column's size.

    It exists for singular matrices too.
    """
    sizes = np.sqrt(np.diag(gram))
    sizes[sizes == 0] = 1
    values, vectors = np.linalg.eigh(gram / np.outer(sizes, sizes))
    return np.linalg.qr((np.sqrt(np.maximum(values, 0) + shift) * vectors).T * sizes)[1]


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Learn from all rows of ``vectors`` (column ``v``, see :func:`~wardstat.llm.vectors.whole_vectors`), or None if there are none."""
    totals = vectors.select(F.posexplode("v").alias("i", "x")).groupBy("i") \
        .agg(F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("i").collect()
    if not totals:
        return None
    n, width, sums = totals[0].n, len(totals), np.array([r.sum for r in totals])

    composed = np.eye(width)
    for number in range(PASSES):
        solve = np.linalg.inv(composed)
        gram = _gram(vectors, width, lambda rows: _centred(rows, n, sums) @ solve)
        shift = 0 if number == PASSES - 1 else 11 * width * (width + 1) * EPS
        composed = _factor(gram, shift) @ composed
    _, singular, directions = np.linalg.svd(composed)
    varies = singular > singular[0] * width * EPS
    variances = singular ** 2 / n
    return Whitening(n, sums, directions[varies].T, variances[varies], variances[varies] / max(variances.sum(), EPS))


def identity_error(vectors: DataFrame, model: Whitening, components: int) -> float:
    """The largest absolute entry of the whitened rows' covariance minus the identity."""
    width = min(components, len(model.variances))
    gram = _gram(vectors, width, lambda rows: model.whiten(rows)[:, :width])
    return float(np.abs(gram / model.n - np.eye(width)).max(initial=0.0))


def _squared_deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Exact sums of (n * x - sum)^2, from halves of 26 bits whose products fit 64 bits."""
    high, low = np.divmod(np.abs(rows * n - sums), 1 << 26)
    parts = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))
    return [(int(a) << 52) + (int(b) << 27) + int(c) for a, b, c in zip(*parts)]


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector's coordinates on the first ``components`` principal components.

    Per row of ``vectors`` (``id`` and ``v``, see :func:`~wardstat.llm.vectors.whole_vectors`) and component: ``n``, the number of
    vectors; ``deviation``, the exact sum over all dimensions of (n * x - sum)^2; ``whitened``, the coordinate
    with variance 1; ``explained``, the component's share of all variance; ``identity_error``, see there.
    """
    id_type = vectors.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, " \
             "identity_error double"
    model = fit_whitening(vectors)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, width = identity_error(vectors, model, components), min(components, len(model.variances))

    def project(batches):
        for part, rows in matrices(batches):
            many, each = len(rows) * width, pa.array(np.repeat(np.arange(len(rows)), width))
            deviations = pa.array(_squared_deviations(rows, model.n, model.sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                part["id"].take(each), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(many, model.n)), deviations.take(each),
                pa.array(model.whiten(rows)[:, :width].ravel()), pa.array(np.tile(model.explained[:width], len(rows))),
                pa.array(np.full(many, error))], names=[x.split()[0] for x in schema.split(", ")])

    return vectors.mapInArrow(project, schema)
