"""Consecutive numbers within a group, however large the group is.

A plain ``row_number`` sorts a whole group in one task.  Here the rows of each
(group, day) are counted first, a running sum over the days gives every day the
number it starts from, and only the rows of one day are ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAST_DAY = "9999-12-31"


def number_within(rows: DataFrame, key: str, day: Column, order: list[Column], number: str = "number",
                  total: str | None = None) -> DataFrame:
    """``rows`` with ``number``: 1, 2, 3... within each ``key``, by ``day`` and then by ``order``.

    Rows without a day come last.  ``total``, if named, receives the number of rows of the key.
    """
    days = rows.withColumn("_day", F.coalesce(day, F.lit(LAST_DAY).cast("date"))).withColumn("_undated", day.isNull())
    slot = ["_day", "_undated"]
    counts = days.groupBy(key, *slot).agg(F.count("*").alias("_rows"))
    over = Window.partitionBy(key).orderBy(*slot)
    sums = counts.select(key, *slot, (F.sum("_rows").over(over) - F.col("_rows")).alias("_before"),
                         F.sum("_rows").over(Window.partitionBy(key)).alias("_total"))
    within = F.row_number().over(Window.partitionBy(key, *slot).orderBy(*order))
    out = days.withColumn("_within", within).join(sums, [key, *slot]) \
        .withColumn(number, F.col("_before") + F.col("_within"))
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.select(*rows.columns, number, *([total] if total else []))
