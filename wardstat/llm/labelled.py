"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from.

    A document without an id is never held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def in_sample(key: str, bound: int, total: int) -> Column:
    """Whether a row is one of about ``bound`` of ``total`` rows, or of all rows when there are fewer.

    The choice depends on the key alone, so a repeated or restarted run learns from the same rows.
    """
    if total <= bound:
        return F.lit(True)
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(bound / total * (1 << 30))
