"""Clinical volume profiles over all history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.rounding import rounded_ratio
from wardstat.operators.stays import distinct_stays


def clean_label(text: Column) -> Column:
    """A one-word category label with case and surrounding spaces folded:
    ' emergency ' and 'EMERGENCY' both read 'Emergency'."""
    t = F.lower(F.trim(text))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.substr(t, F.lit(2)))


def admission_type_profile(admissions: DataFrame) -> DataFrame:
    """Per admission type, case and space variants folded: distinct stays,
    mean stay length, and mortality and ICU rates (percent of stays)."""
    stays = distinct_stays(admissions, ["admission_type", "length_of_stay_days", "mortality_flag", "icu_stay_flag"])
    los = F.col("length_of_stay_days")
    g = stays.groupBy(clean_label(F.col("admission_type")).alias("admission_type")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(los.cast("long")).alias("los_sum"),
        F.count(los).alias("los_n"),
        F.sum(F.when(F.col("mortality_flag") == 1, 1).otherwise(0)).alias("deaths"),
        F.sum(F.when(F.col("icu_stay_flag") == 1, 1).otherwise(0)).alias("icu"),
    )
    return g.select(
        "admission_type", F.col("stays").cast("long"),
        rounded_ratio(F.col("los_sum"), F.col("los_n")).alias("avg_los"),
        rounded_ratio(F.col("deaths") * 100, F.col("stays")).alias("mortality_rate"),
        rounded_ratio(F.col("icu") * 100, F.col("stays")).alias("icu_rate"),
    )


def lab_test_volume(lab_results: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per hospital and lab test code: results, abnormal results (flag present
    and not 'normal' in any case or spacing), their share, and stays tested.

    Results are reduced per (admission, test code) before they meet the
    stays, and the final aggregation combines map-side, so the test code
    that holds a tenth of all results never gathers in one task.
    """
    flag = F.col("abnormal_flag")
    abnormal = flag.isNotNull() & (F.lower(F.trim(flag)) != "normal")
    per_stay = lab_results.dropDuplicates(["lab_result_id"]).groupBy("admission_id", "test_code").agg(
        F.count(F.lit(1)).alias("results"),
        F.sum(F.when(abnormal, 1).otherwise(0)).alias("abnormal"),
    )
    stays = distinct_stays(admissions, ["hospital_id"])
    g = per_stay.join(stays, "admission_id").groupBy("hospital_id", "test_code").agg(
        F.sum("results").alias("results"),
        F.sum("abnormal").alias("abnormal"),
        F.count(F.lit(1)).alias("stays_tested"),
    )
    return g.select(
        "hospital_id", "test_code", F.col("results").cast("long"), F.col("abnormal").cast("long").alias("abnormal_results"),
        rounded_ratio(F.col("abnormal") * 100, F.col("results")).alias("abnormal_pct"),
        F.col("stays_tested").cast("long"),
    )
