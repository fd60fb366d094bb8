"""Care-path plans against cases worked out by hand, and the laws their results obey."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from wardstat.operators.numbering import number_within
from wardstat.sources.schemas import HOSPITALS, MEDICAL_CONDITIONS


def at(text):
    return datetime.fromisoformat(text)


def stay(number, patient, start, end=None, **more):
    return {"admission_id": number, "patient_id": patient, "admission_date": at(start),
            "discharge_date": end and at(end), **more}


def conditions(spark):
    return spark.createDataFrame([("C1", "One", "X", "Heart", "Mild", None, None), ("C2", "Two", "X", None, "Mild", None, None),
                                  ("C3", "None", "X", "Rare", "Mild", None, None)], MEDICAL_CONDITIONS)


def hospitals(spark, beds):
    return spark.createDataFrame([(i, f"H{i}", *[None] * 5, b, *[None] * 4) for i, b in beds.items()], HOSPITALS)


def test_numbers_run_on_over_days_and_end_with_undated_rows(spark):
    rows = [(1, "2024-01-02", 5), (1, "2024-01-02", 4), (1, None, 0), (1, "2023-05-05", 9), (1, "9999-12-31", 1),
            (2, None, 3)]
    df = spark.createDataFrame(rows, "k int, d string, x int").withColumn("d", F.col("d").cast("date"))
    got = number_within(df, "k", F.col("d"), [F.col("x")], "n", "all").collect()
    assert {(r.k, r.x): (r.n, r["all"]) for r in got} == {
        (1, 9): (1, 5), (1, 4): (2, 5), (1, 5): (3, 5), (1, 1): (4, 5), (1, 0): (5, 5), (2, 3): (1, 1)}
