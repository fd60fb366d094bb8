"""Vectors as rows of whole numbers, in tables and as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.vector_search import quantise

ROWS_AT_ONCE = 4096


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                  scale: int = 64, offset: int = 0, label_column: str | None = None) -> DataFrame:
    """``id``, ``v`` (the components as floor(scale * x) + offset) and, if asked for, ``label`` of all rows that
    take part.

    Vectors that are null, empty or hold a null or non-finite component take no part, nor do those whose length
    is not the most common one (the longer, if two are).
    """
    whole = F.transform(quantise(F.col(vector_column), scale), lambda x: x.cast("long") + offset)
    label = [F.col(label_column).alias("label")] if label_column else []
    rows = vectors.select(F.col(id_column).alias("id"), *label, whole.alias("v")).where("v IS NOT NULL")
    sizes = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("v") == (sizes.width if sizes else 0))


def matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The vectors in column ``v`` as rows of a matrix."""
    column = rows["v"].combine_chunks() if isinstance(rows, pa.Table) else rows["v"]
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches that keep what is computed at once small, each with its matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, matrix(part)
