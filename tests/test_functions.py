from datetime import date

import pytest
from pyspark.sql import functions as F

from wardstat.functions.dates import months_before, padded_month_name, padded_weekday_name
from wardstat.functions.rounding import money_mean, rounded_ratio


@pytest.mark.parametrize("num,den,places,expected", [
    (201 * 100, 20000, 2, 1.01),      # exactly half a cent rounds away from zero
    (107, 40, 2, 2.68),               # 2.675, which a double would round down
    (-107, 40, 2, -2.68),
    (1, 3, 2, 0.33),
    (2, 3, 0, 1.0),
    (5, 0, 2, None),
    (None, 4, 2, None),
])
def test_rounded_ratio(spark, num, den, places, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    got = df.select(rounded_ratio(F.col("n"), F.col("d"), places).alias("r")).first().r
    assert got == expected


def test_money_mean_is_exact(spark):
    # (10.01 + 0.00) / 2 = 5.005 exactly, which rounds up to 5.01.
    df = spark.createDataFrame([("10.01",), ("0.00",)], "v string") \
        .select(F.col("v").cast("decimal(14,2)").alias("v"))
    got = df.agg(money_mean(F.sum("v"), F.count("v")).alias("m")).first().m
    assert got == 5.01


@pytest.mark.parametrize("as_of,months,expected", [
    (date(2025, 2, 28), 12, date(2024, 2, 29)),   # month end maps to month end
    (date(2024, 12, 31), 12, date(2023, 12, 31)),
    (date(2024, 3, 31), 1, date(2024, 2, 29)),
    (date(2024, 3, 15), 24, date(2022, 3, 15)),
    (date(2024, 5, 30), 3, date(2024, 2, 29)),    # clipped to the shorter month
])
def test_months_before(as_of, months, expected):
    assert months_before(as_of, months) == expected


def test_padded_names(spark):
    df = spark.createDataFrame([("2024-05-03 10:00:00",)], "t string") \
        .select(F.to_timestamp_ntz(F.col("t")).alias("t"))
    row = df.select(padded_month_name(F.col("t")).alias("m"), padded_weekday_name(F.col("t")).alias("d")).first()
    assert row.m == "May      " and row.d == "Friday   "
