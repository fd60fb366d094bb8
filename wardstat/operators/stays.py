"""Stays and bills in the shape the analytic plans consume.

The admissions feed re-sends rows (exact copies), so every plan starts from
one row per ``admission_id``.  Bills are pre-aggregated per stay before they
meet the stays: a stay with several bills then carries its bill count as a
weight, which reproduces "one joined row per bill" exactly without fanning
the stay out, and keeps a stay with thousands of bills in one small row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.dates import months_before, ntz_literal


def in_trailing_window(col: str, as_of, months: int) -> Column:
    """``col >= as_of - months`` (month-end to month-end), no upper bound.

    The cutoff is a literal, so the predicate reaches the Parquet scan.
    """
    return F.col(col) >= ntz_literal(months_before(as_of, months))


def distinct_stays(admissions: DataFrame, columns: list[str] | None = None,
                   window: Column | None = None) -> DataFrame:
    """One row per admission_id, optionally filtered first.

    Re-sent rows are identical in every column, so any copy is the stay.
    Filtering before the dedupe keeps the filter at the scan and the shuffle
    small; projecting first keeps the shuffle narrow.
    """
    df = admissions
    if window is not None:
        df = df.filter(window)
    if columns is not None:
        keep = list(dict.fromkeys(["admission_id", *columns]))
        df = df.select(*keep)
    return df.dropDuplicates(["admission_id"])


def bills_per_stay(billing: DataFrame) -> DataFrame:
    """Per admission_id: bill count and exact sums and counts of the money columns."""
    return billing.groupBy("admission_id").agg(
        F.count(F.lit(1)).alias("n_bills"),
        F.sum("total_charges").alias("charges_sum"),
        F.count("total_charges").alias("charges_n"),
        F.sum("insurance_covered").alias("insurance_sum"),
        F.sum("patient_responsibility").alias("patient_sum"),
    )


def with_bills(stays: DataFrame, billing: DataFrame, required: bool = False) -> DataFrame:
    """Attach each stay's bills as weights.

    ``rows`` is the number of joined rows the stay stands for: its bill count,
    or 1 for an unbilled stay (a NULL-charge row) unless ``required``, in
    which case unbilled stays are dropped.
    """
    bills = bills_per_stay(billing)
    joined = stays.join(bills, "admission_id", "inner" if required else "left")
    return joined.withColumn("rows", F.coalesce(F.col("n_bills"), F.lit(1)).cast("long"))


def weighted(flag: Column, weight: Column) -> Column:
    """Sum of ``weight`` over rows where ``flag`` holds."""
    return F.sum(F.when(flag, weight).otherwise(F.lit(0)))


def stay_measures(weight: str = "rows") -> list[Column]:
    """Aggregates over joined stay-bill rows, expressed through stay weights.

    Produces: total_admissions (stays), rows (joined rows), los_sum / los_n
    (stay length summed and counted over joined rows with a known length),
    r30_rows, mortality_rows, charges_sum, charges_n.
    """
    w = F.col(weight)
    los = F.col("length_of_stay_days")
    return [
        F.count(F.lit(1)).alias("total_admissions"),
        F.sum(w).alias("rows"),
        F.sum(los.cast("long") * w).alias("los_sum"),
        weighted(los.isNotNull(), w).alias("los_n"),
        weighted(F.col("readmission_within_30days") == 1, w).alias("r30_rows"),
        weighted(F.col("mortality_flag") == 1, w).alias("mortality_rows"),
        F.sum("charges_sum").alias("charges_sum"),
        F.sum("charges_n").alias("charges_n"),
    ]


def resum(names: list[str]) -> list[Column]:
    """Re-aggregate additive measures after a join to a dimension."""
    return [F.sum(n).alias(n) for n in names]
