"""Daily admissions per hospital for the coming weeks.

A forecast is a hospital's recent daily mean, times what is usual for the weekday
if that helps.  Which length of memory and whether weekdays help is decided by
forecasting earlier periods, each from the days before it alone, and taking the
variant with the least squared error.  Only stays before ``as_of`` are ever read.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.dates import as_date, ntz_literal
from wardstat.operators.stays import distinct_stays

MEMORY_DAYS = [90, 180, 365]
VARIANTS = list(product(MEMORY_DAYS, [False, True]))
"""Days remembered, and whether weekdays differ."""


def _forecasts(hospitals: DataFrame, counts: DataFrame, starts: list, horizon: int) -> DataFrame:
    """``forecasts`` (one per variant) for every hospital and each of the ``horizon`` days from every start."""
    before = counts.withColumn("start", F.explode(F.lit(starts))) \
        .withColumn("age", F.datediff("start", "day")).where(F.col("age").between(1, max(MEMORY_DAYS)))
    weekdays = F.array(*(F.coalesce(F.sum(F.when(F.weekday("day") == d, F.col("n"))), F.lit(0)) for d in range(7)))
    network = before.groupBy("start").agg(F.max("age").alias("reach"),  # an archive may be younger than the memory
                                          F.sum("n").alias("all"), weekdays.alias("weekdays"))
    levels = before.groupBy("hospital_id", "start").agg(
        *(F.sum(F.when(F.col("age") <= days, F.col("n"))).alias(f"last_{days}") for days in MEMORY_DAYS))
    grid = hospitals.select("hospital_id").withColumn("start", F.explode(F.lit(starts))) \
        .withColumn("forecast_date", F.explode(F.sequence("start", F.date_add("start", horizon - 1))))
    joined = grid.join(levels, ["hospital_id", "start"], "left").join(network, "start", "left")
    usual = 7 * (F.col("weekdays")[F.weekday("forecast_date")] + 1) / (F.col("all") + 7)
    variants = [F.coalesce(F.col(f"last_{days}") / F.least(F.lit(days), "reach"), F.lit(0.0))
                * (F.coalesce(usual, F.lit(1.0)) if by_weekday else 1) for days, by_weekday in VARIANTS]
    return joined.select("hospital_id", "start", "forecast_date", F.array(*variants).alias("forecasts"))


def admissions_forecast(hospitals: DataFrame, admissions: DataFrame, as_of, horizon: int = 30,
                        trials: int = 6) -> DataFrame:
    """Expected admissions per hospital and day, from ``as_of`` on for ``horizon`` days.

    A hospital without earlier stays has a forecast of 0.
    """
    start = as_date(as_of)
    stays = distinct_stays(admissions, ["hospital_id", "admission_date"], F.col("admission_date") < ntz_literal(start))
    counts = stays.groupBy("hospital_id", F.to_date("admission_date").alias("day")).agg(F.count("*").alias("n"))
    earlier = [start - timedelta(days=horizon * (k + 1)) for k in range(trials)]
    actual = counts.withColumnRenamed("day", "forecast_date")
    tried = _forecasts(hospitals, counts, earlier, horizon).join(actual, ["hospital_id", "forecast_date"], "left")
    missed = [F.sum((F.col("forecasts")[i] - F.coalesce("n", F.lit(0))) ** 2) for i in range(len(VARIANTS))]
    errors = [e or 0.0 for e in tried.agg(*missed).first()]
    best = errors.index(min(errors))
    return _forecasts(hospitals, counts, [start], horizon) \
        .select("hospital_id", "forecast_date", F.col("forecasts")[best].alias("forecast"))
