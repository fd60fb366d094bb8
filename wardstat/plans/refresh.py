"""Loads and refreshes: rebuild the admissions and billing tables, publish
the views, write the dashboard extracts and summarise a load."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat import DEFAULT_AS_OF
from wardstat.functions.rounding import rounded_ratio
from wardstat.operators.derive import derive_stay_fields, price_admissions
from wardstat.operators.readmissions import label_readmissions
from wardstat.plans import exports, quality, views
from wardstat.sources.schemas import ADMISSIONS, BILLING, OPERATIONAL_TABLES
from wardstat.sources.sinks import (
    export_extracts,
    write_extracts,
    overwrite_table,
    table_row_counts,
)
from wardstat.sources.tables import conform, load_table

LOADED_ADMISSION_COLUMNS = [
    "admission_id", "patient_id", "hospital_id", "department_id", "admission_date", "discharge_date",
    "primary_diagnosis_id", "length_of_stay_days", "patient_age_at_admission", "readmission_flag",
    "readmission_within_30days", "previous_admission_id", "discharge_disposition", "mortality_flag",
    "icu_stay_flag", "icu_days",
]

READMISSION_COLUMNS = ["readmission_within_30days", "readmission_flag", "previous_admission_id"]


def rebuild_admissions(raw: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per stay with derived stay fields and chronological labels.

    Stay length is at least one day (NULL stays NULL); a missing discharge
    stays missing; age, ICU days and disposition are derived; readmission
    columns are recomputed from the dates.  Every other column is kept.
    """
    derived = derive_stay_fields(raw, patients, derive_missing=False)
    labels = label_readmissions(derived).drop("patient_id")
    out = derived.drop(*READMISSION_COLUMNS).join(labels, "admission_id")
    return conform(out, ADMISSIONS)


def load_admissions(raw: DataFrame, patients: DataFrame, target) -> DataFrame:
    """Rebuild the admissions table, overwrite it at ``target`` and return
    the table as stored.  For a Parquet target the load report (rows and the
    mean of both readmission flags) is written beside it as
    ``admissions_load_report``."""
    spark = raw.sparkSession
    overwrite_table(rebuild_admissions(raw, patients), target, "admissions")
    loaded = load_table(spark, target, "admissions")
    if isinstance(target, str):
        flag_report(loaded).write.mode("overwrite").parquet(f"{target.rstrip('/')}/admissions_load_report.parquet")
    return loaded


def flag_report(admissions: DataFrame) -> DataFrame:
    """Row count and mean of both readmission flags of a loaded table."""
    return admissions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("readmission_within_30days").alias("mean_readmission_within_30days"),
        F.avg("readmission_flag").alias("mean_readmission_flag"),
    )


def load_billing(charge_inputs: DataFrame, target, icu_basis: str = "flag") -> DataFrame:
    """Price every distinct stay into one bill (billing_id = admission_id),
    overwrite the billing table at ``target`` and return it as stored.

    ``charge_inputs`` holds one row per stay with the inputs listed by
    :func:`wardstat.operators.derive.price_admissions`.
    """
    spark = charge_inputs.sparkSession
    bills = price_admissions(charge_inputs.dropDuplicates(["admission_id"]), icu_basis=icu_basis) \
        .withColumn("billing_id", F.col("admission_id"))
    overwrite_table(conform(bills, BILLING), target, "billing")
    return load_table(spark, target, "billing")


BASE_EXTRACTS = ["hospitals", "departments", "medical_conditions", "patients", "admissions", "billing"]


def dashboard_frames(tables: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Functions that build the six base tables and the three all-history aggregates."""
    frames = {name: partial(tables.__getitem__, name) for name in BASE_EXTRACTS}
    frames["hospital_kpis"] = lambda: exports.export_hospital_kpis(
        tables["hospitals"], tables["admissions"], tables["billing"])
    frames["readmission_by_diagnosis"] = lambda: exports.export_readmission_by_diagnosis(
        tables["admissions"], tables["medical_conditions"])
    frames["monthly_revenue"] = lambda: exports.export_monthly_revenue(tables["admissions"], tables["billing"])
    return frames


def dashboard_export(tables: Mapping[str, DataFrame], directory: str) -> DataFrame:
    """Write the dashboard extracts into ``directory``; one status row each.

    Base tables and the per-hospital aggregate are written in parallel part
    files; the per-diagnosis and per-month aggregates, bounded by the
    diagnosis list and the calendar, are gathered into one file each.
    """
    return export_extracts(dashboard_frames(tables), directory,
                           single_file=["readmission_by_diagnosis", "monthly_revenue"])


def export_failures(tables: Mapping[str, DataFrame], directory: str) -> DataFrame:
    """Write the dashboard extracts as far as possible; return those that failed, each with its reason."""
    return write_extracts(dashboard_frames(tables), directory, single_file=["readmission_by_diagnosis", "monthly_revenue"]) \
        .where("NOT ok").select("extract_name", "reason")


VIEW_NAMES = ["hospital_kpis", "department_performance", "readmission_by_diagnosis", "patient_journey",
              "readmission_risk_factors", "monthly_revenue", "payment_metrics", "los_analysis",
              "icu_metrics", "daily_admission_trends", "seasonal_patterns", "high_risk_patients",
              "capacity_metrics"]


def view_frames(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> dict[str, Callable[[], DataFrame]]:
    """Functions that build the thirteen analytic views for one reporting date."""
    t = tables
    return {
        "hospital_kpis": lambda: views.hospital_kpis(t["hospitals"], t["admissions"], t["billing"], as_of),
        "department_performance": lambda: views.department_performance(
            t["departments"], t["hospitals"], t["admissions"], t["billing"], as_of),
        "readmission_by_diagnosis": lambda: views.readmission_by_diagnosis(
            t["admissions"], t["medical_conditions"], t["billing"], as_of),
        "patient_journey": lambda: views.patient_journey(t["admissions"], t["medical_conditions"]),
        "readmission_risk_factors": lambda: views.readmission_risk_factors(
            t["admissions"], t["medical_conditions"], t["billing"], t["patient_procedures"]),
        "monthly_revenue": lambda: views.monthly_revenue(t["admissions"], t["departments"], t["hospitals"],
                                                 t["billing"], as_of),
        "payment_metrics": lambda: views.payment_metrics(t["billing"], t["admissions"], t["hospitals"], as_of),
        "los_analysis": lambda: views.los_analysis(t["admissions"], t["medical_conditions"], as_of),
        "icu_metrics": lambda: views.icu_metrics(t["admissions"], t["hospitals"], t["departments"], t["billing"], as_of),
        "daily_admission_trends": lambda: views.daily_admission_trends(t["admissions"], as_of),
        "seasonal_patterns": lambda: views.seasonal_patterns(t["admissions"], t["medical_conditions"], as_of),
        "high_risk_patients": lambda: views.high_risk_patients(t["patients"], t["admissions"],
                                                       t["patient_medical_history"], t["billing"], as_of),
        "capacity_metrics": lambda: views.capacity_metrics(t["hospitals"], t["departments"], t["admissions"], as_of),
    }


def export_view_extracts(tables: Mapping[str, DataFrame], directory: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Materialise the thirteen views for ``as_of`` as headed CSV extracts."""
    return export_extracts(view_frames(tables, as_of), directory)


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the views as temporary views ``v_<name>`` (replacing existing
    ones) and return each view's row count."""
    for name, build in view_frames(tables, as_of).items():
        build().createOrReplaceTempView(f"v_{name}")
    counts = table_row_counts({f"v_{name}": spark.table(f"v_{name}") for name in VIEW_NAMES})
    return counts.withColumnRenamed("table_name", "view_name")


SUMMARY_TABLES = ["patients", "hospitals", "departments", "admissions", "billing"]


def load_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per operational table, plus the share of distinct stays flagged
    as 30-day and as 90-day readmissions, each under its own name."""
    parts = [tables[name].agg(F.lit(f"{name}_rows").alias("metric"),
                              F.count(F.lit(1)).cast("double").alias("value"))
             for name in SUMMARY_TABLES]
    stays = tables["admissions"].select("admission_id", "readmission_within_30days", "readmission_flag") \
        .dropDuplicates(["admission_id"])
    flags = stays.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("readmission_within_30days") == 1, 1).otherwise(0)).alias("r30"),
        F.sum(F.when(F.col("readmission_flag") == 1, 1).otherwise(0)).alias("r90"),
    )
    rates = flags.select(
        F.explode(F.array(
            F.struct(F.lit("readmission_30day_pct").alias("metric"),
                     rounded_ratio(F.col("r30") * 100, F.col("n")).alias("value")),
            F.struct(F.lit("readmission_90day_pct").alias("metric"),
                     rounded_ratio(F.col("r90") * 100, F.col("n")).alias("value")),
        )).alias("m")).select("m.metric", "m.value")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.unionByName(rates)


REFRESH_STATUS = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("ok", T.BooleanType()),
])


def nightly_refresh(spark: SparkSession, source, target: str, extracts_dir: str,
                    as_of=DEFAULT_AS_OF, charge_inputs: DataFrame | None = None) -> DataFrame:
    """One run of the nightly refresh.

    Reads the raw tables, quarantines stays failing the reference checks,
    rebuilds admissions (dedupe, derived fields, chronological labels),
    rebuilds billing (repriced from ``charge_inputs`` when given, else the
    delivered bills of known stays), writes every table to ``target``,
    publishes the views and writes the dashboard extracts.  Returns one
    status row per table, view and extract.
    """
    raw = {name: load_table(spark, source, name) for name in OPERATIONAL_TABLES}
    quarantine = quality.split_admissions(
        raw["admissions"], raw["patients"], raw["hospitals"], raw["departments"],
        raw["medical_conditions"], f"{target}/admissions_clean.parquet", f"{target}/admissions_quarantine.parquet")
    clean = load_table(spark, target, "admissions_clean", ADMISSIONS)
    admissions = load_admissions(clean, raw["patients"], target)
    if charge_inputs is not None:
        load_billing(charge_inputs, target)
    else:
        bills = raw["billing"].dropDuplicates(["billing_id"]) \
            .join(admissions.select("admission_id"), "admission_id", "left_semi")
        overwrite_table(conform(bills, BILLING), target, "billing")
    for name in OPERATIONAL_TABLES:
        if name not in ("admissions", "billing"):
            overwrite_table(raw[name], target, name)
    tables = {name: load_table(spark, target, name) for name in OPERATIONAL_TABLES}
    counts = table_row_counts(tables).select(
        F.lit("table").alias("step"), F.col("table_name").alias("name"), "row_count", F.lit(True).alias("ok"))
    quarantined = quarantine.agg(F.lit("quarantine").alias("step"), F.lit("admissions").alias("name"),
                                 F.count(F.lit(1)).cast("long").alias("row_count"), F.lit(True).alias("ok"))
    published = register_views(spark, tables, as_of).select(
        F.lit("view").alias("step"), F.col("view_name").alias("name"), "row_count", F.lit(True).alias("ok"))
    extracts = dashboard_export(tables, extracts_dir).select(
        F.lit("extract").alias("step"), F.col("extract_name").alias("name"), "row_count", "ok")
    status = counts.unionByName(quarantined).unionByName(published).unionByName(extracts)
    # A few dozen status rows, one per table, view and extract.
    return spark.createDataFrame(status.collect(), REFRESH_STATUS)


__all__ = [
    "rebuild_admissions", "load_admissions", "flag_report", "load_billing", "dashboard_export",
    "export_view_extracts", "register_views", "load_summary", "nightly_refresh",
]
