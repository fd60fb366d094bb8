"""All-history aggregates written for dashboards.

These are not the trailing-window views of the same names: they cover the
whole history and carry fewer columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.dates import year_month
from wardstat.functions.rounding import money_mean, money_value, rounded_ratio
from wardstat.operators.stays import distinct_stays, resum, stay_measures, with_bills


def export_hospital_kpis(hospitals: DataFrame, admissions: DataFrame, billing: DataFrame) -> DataFrame:
    """Every hospital, idle ones included (0 stays, NULL measures), with stays,
    patients, average stay, 30-day readmission rate and average charges."""
    stays = distinct_stays(admissions, ["patient_id", "hospital_id", "length_of_stay_days",
                                        "readmission_within_30days", "mortality_flag"])
    per_hospital = with_bills(stays, billing).groupBy("hospital_id").agg(
        *stay_measures(), F.count_distinct("patient_id").alias("unique_patients"))
    dims = hospitals.select("hospital_id", "hospital_name", "city", "state", "total_beds")
    j = dims.join(per_hospital, "hospital_id", "left")
    return j.select(
        "hospital_id", "hospital_name", "city", "state", "total_beds",
        F.coalesce(F.col("total_admissions"), F.lit(0)).cast("long").alias("total_admissions"),
        F.coalesce(F.col("unique_patients"), F.lit(0)).cast("long").alias("unique_patients"),
        rounded_ratio(F.col("los_sum"), F.col("los_n")).alias("avg_length_of_stay"),
        rounded_ratio(F.col("r30_rows").cast("decimal(38,0)") * 100, F.col("rows")).alias("readmission_rate_30day"),
        money_mean(F.col("charges_sum"), F.col("charges_n")).alias("avg_charges_per_admission"),
    )


def export_readmission_by_diagnosis(admissions: DataFrame, medical_conditions: DataFrame,
                                    min_cases: int = 10, ordered: bool = True) -> DataFrame:
    """Per diagnosis with at least ``min_cases`` stays, all history, without
    billing: stays, 30-day readmissions, rate and average stay."""
    stays = distinct_stays(admissions, ["primary_diagnosis_id", "length_of_stay_days",
                                        "readmission_within_30days"])
    los = F.col("length_of_stay_days")
    per_dx = stays.groupBy("primary_diagnosis_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("readmission_within_30days") == 1, 1).otherwise(0)).alias("r30"),
        F.sum(los.cast("long")).alias("los_sum"),
        F.count(los).alias("los_n"),
    )
    mc = medical_conditions.select("condition_id", "condition_name", "category")
    g = per_dx.join(mc, per_dx["primary_diagnosis_id"] == mc["condition_id"]) \
        .groupBy("condition_name", "category").agg(*resum(["n", "r30", "los_sum", "los_n"])) \
        .filter(F.col("n") >= min_cases)
    out = g.select(
        "condition_name", "category",
        F.col("n").cast("long").alias("total_admissions"),
        F.col("r30").cast("long").alias("readmissions_30day"),
        rounded_ratio(F.col("r30").cast("decimal(38,0)") * 100, F.col("n")).alias("readmission_rate"),
        rounded_ratio(F.col("los_sum"), F.col("los_n")).alias("avg_los"),
    )
    if ordered:
        out = out.orderBy(F.col("readmission_rate").desc_nulls_first(), "condition_name", "category")
    return out


def export_monthly_revenue(admissions: DataFrame, billing: DataFrame, ordered: bool = True) -> DataFrame:
    """Whole network by admission month, newest first: billed stays, revenue
    and revenue per stay-bill row.  Unbilled stays and bills of unknown
    stays drop out."""
    stays = distinct_stays(admissions, ["admission_date"])
    billed = with_bills(stays, billing, required=True)
    adm = F.col("admission_date")
    g = billed.groupBy(year_month(adm).alias("year_month"), F.year(adm).alias("year"),
                       F.month(adm).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("charges_sum").alias("charges_sum"),
        F.sum("charges_n").alias("charges_n"),
    )
    out = g.select(
        "year_month",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("n").cast("long").alias("total_admissions"),
        money_value(F.col("charges_sum")).alias("total_revenue"),
        money_mean(F.col("charges_sum"), F.col("charges_n")).alias("avg_revenue_per_admission"),
    )
    return out.orderBy(F.col("year_month").desc()) if ordered else out


def reconcile_export_totals(hospitals: DataFrame, admissions: DataFrame, billing: DataFrame,
                            medical_conditions: DataFrame) -> DataFrame:
    """Stay and revenue totals of the three dashboard extracts side by side.

    They differ when stays lack a known hospital, diagnosis or bill."""
    kpis = export_hospital_kpis(hospitals, admissions, billing).agg(
        F.lit("hospital_kpis").alias("extract_name"),
        F.sum("total_admissions").alias("total_admissions"),
        F.lit(None).cast("double").alias("total_revenue"))
    dx = export_readmission_by_diagnosis(admissions, medical_conditions, ordered=False).agg(
        F.lit("readmission_by_diagnosis").alias("extract_name"),
        F.sum("total_admissions").alias("total_admissions"),
        F.lit(None).cast("double").alias("total_revenue"))
    stays = distinct_stays(admissions, ["admission_date"])
    billed = with_bills(stays, billing, required=True)
    rev = billed.agg(
        F.lit("monthly_revenue").alias("extract_name"),
        F.count(F.lit(1)).alias("total_admissions"),
        money_value(F.sum("charges_sum")).alias("total_revenue"))
    return kpis.unionByName(dx).unionByName(rev).select(
        "extract_name", F.col("total_admissions").cast("long").alias("total_admissions"),
        "total_revenue")
