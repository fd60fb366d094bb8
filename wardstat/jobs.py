"""Runnable jobs: each reads the tables it needs from a folder of Parquet
tables (``<folder>/<table>.parquet``) and returns the job's DataFrame.

These are the entry points a scheduler calls with (spark, folder); the work
itself lives in the plan and operator modules.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardstat import DEFAULT_AS_OF
from wardstat.plans import exports, pathways, quality, relabelled, views
from wardstat.sources.tables import StoredTables, load_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


# -- analytic views ----------------------------------------------------------

def hospital_kpis(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.hospital_kpis(_t(spark, folder, "hospitals"), _t(spark, folder, "admissions"),
                               _t(spark, folder, "billing"), as_of)


def department_performance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.department_performance(_t(spark, folder, "departments"), _t(spark, folder, "hospitals"),
                                        _t(spark, folder, "admissions"), _t(spark, folder, "billing"), as_of)


def readmission_by_diagnosis(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.readmission_by_diagnosis(_t(spark, folder, "admissions"), _t(spark, folder, "medical_conditions"),
                                          _t(spark, folder, "billing"), as_of)


def patient_journey(spark: SparkSession, folder: str) -> DataFrame:
    return views.patient_journey(_t(spark, folder, "admissions"), _t(spark, folder, "medical_conditions"))


def readmission_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    return views.readmission_risk_factors(_t(spark, folder, "admissions"), _t(spark, folder, "medical_conditions"),
                                          _t(spark, folder, "billing"), _t(spark, folder, "patient_procedures"))


def monthly_revenue(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.monthly_revenue(_t(spark, folder, "admissions"), _t(spark, folder, "departments"),
                                 _t(spark, folder, "hospitals"), _t(spark, folder, "billing"), as_of)


def payment_metrics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.payment_metrics(_t(spark, folder, "billing"), _t(spark, folder, "admissions"),
                                 _t(spark, folder, "hospitals"), as_of)


def los_analysis(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.los_analysis(_t(spark, folder, "admissions"), _t(spark, folder, "medical_conditions"), as_of)


def icu_metrics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.icu_metrics(_t(spark, folder, "admissions"), _t(spark, folder, "hospitals"),
                             _t(spark, folder, "departments"), _t(spark, folder, "billing"), as_of)


def daily_admission_trends(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.daily_admission_trends(_t(spark, folder, "admissions"), as_of)


def seasonal_patterns(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.seasonal_patterns(_t(spark, folder, "admissions"), _t(spark, folder, "medical_conditions"), as_of)


def high_risk_patients(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.high_risk_patients(_t(spark, folder, "patients"), _t(spark, folder, "admissions"),
                                    _t(spark, folder, "patient_medical_history"), _t(spark, folder, "billing"),
                                    as_of, fan_out=True)


def high_risk_patients_distinct(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.high_risk_patients(_t(spark, folder, "patients"), _t(spark, folder, "admissions"),
                                    _t(spark, folder, "patient_medical_history"), _t(spark, folder, "billing"),
                                    as_of, fan_out=False)


def capacity_metrics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.capacity_metrics(_t(spark, folder, "hospitals"), _t(spark, folder, "departments"),
                                  _t(spark, folder, "admissions"), as_of)


# -- dashboard aggregates -----------------------------------------------------

def export_hospital_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_hospital_kpis(_t(spark, folder, "hospitals"), _t(spark, folder, "admissions"),
                                        _t(spark, folder, "billing"))


def export_readmission_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_readmission_by_diagnosis(_t(spark, folder, "admissions"),
                                                   _t(spark, folder, "medical_conditions"))


def export_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_monthly_revenue(_t(spark, folder, "admissions"), _t(spark, folder, "billing"))


def reconcile_export_totals(spark: SparkSession, folder: str) -> DataFrame:
    return exports.reconcile_export_totals(_t(spark, folder, "hospitals"), _t(spark, folder, "admissions"),
                                           _t(spark, folder, "billing"), _t(spark, folder, "medical_conditions"))


# -- relabelling from the dates -------------------------------------------------

def label_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    return relabelled.label_readmissions(_t(spark, folder, "admissions"))


def label_readmissions_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return relabelled.label_readmissions_by_arrival(_t(spark, folder, "admissions"))


def hospital_kpis_relabelled(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return relabelled.hospital_kpis_relabelled(_t(spark, folder, "hospitals"), _t(spark, folder, "admissions"),
                                               _t(spark, folder, "billing"), as_of)


def readmission_by_diagnosis_relabelled(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return relabelled.readmission_by_diagnosis_relabelled(
        _t(spark, folder, "admissions"), _t(spark, folder, "medical_conditions"), _t(spark, folder, "billing"), as_of)


def patient_journey_relabelled(spark: SparkSession, folder: str) -> DataFrame:
    return relabelled.patient_journey_relabelled(_t(spark, folder, "admissions"),
                                                 _t(spark, folder, "medical_conditions"))


def readmission_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    return relabelled.readmission_flag_audit(_t(spark, folder, "admissions"))


def readmission_chains(spark: SparkSession, folder: str) -> DataFrame:
    return relabelled.readmission_chains(_t(spark, folder, "admissions"))


def flag_los_outliers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return relabelled.flag_los_outliers(_t(spark, folder, "admissions"), _t(spark, folder, "medical_conditions"),
                                        as_of)


def approx_unique_patients_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return relabelled.approx_unique_patients_by_hospital(_t(spark, folder, "admissions"))


def approx_los_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return relabelled.approx_los_quantiles(_t(spark, folder, "admissions"), _t(spark, folder, "medical_conditions"))


# -- derivations ------------------------------------------------------------------

def derive_stay_fields(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.operators.derive import STAY_FIELD_COLUMNS, derive_stay_fields as derive
    return derive(_t(spark, folder, "admissions"), _t(spark, folder, "patients")).select(*STAY_FIELD_COLUMNS)


def admission_features(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.operators.derive import admission_features as features
    return features(_t(spark, folder, "admissions"), _t(spark, folder, "medical_conditions"),
                    _t(spark, folder, "billing"), _t(spark, folder, "patient_procedures"),
                    _t(spark, folder, "patient_medications"), _t(spark, folder, "lab_results"))


# -- data quality -------------------------------------------------------------------

def validate_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.admission_failures(_t(spark, folder, "admissions"), _t(spark, folder, "patients"),
                                      _t(spark, folder, "hospitals"), _t(spark, folder, "departments"),
                                      _t(spark, folder, "medical_conditions"))


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.sources.schemas import OPERATIONAL_TABLES
    return quality.referential_integrity_report({n: _t(spark, folder, n) for n in OPERATIONAL_TABLES})


def validate_billing_shares(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_billing_shares(_t(spark, folder, "billing"))


def deduplicate_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.deduplicate_admissions(_t(spark, folder, "admissions"))


# -- sources, sinks and refreshes -----------------------------------------------------

def load_table_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Full scan of the admissions table with its declared schema."""
    return _t(spark, folder, "admissions")


ADMISSIONS_PER_HOSPITAL_SQL = """
SELECT h.hospital_id, h.hospital_name, COUNT(DISTINCT a.admission_id) AS stays,
       COUNT(DISTINCT a.patient_id) AS patients
FROM admissions a JOIN hospitals h ON a.hospital_id = h.hospital_id
GROUP BY h.hospital_id, h.hospital_name
"""


def run_query(spark: SparkSession, folder: str, sql: str = ADMISSIONS_PER_HOSPITAL_SQL) -> DataFrame:
    """Ad hoc SQL over the operational tables registered as views."""
    from wardstat.sources.schemas import OPERATIONAL_TABLES
    from wardstat.sources.tables import run_query as run
    return run(spark, sql, {n: _t(spark, folder, n) for n in OPERATIONAL_TABLES})


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.sources.schemas import OPERATIONAL_TABLES
    from wardstat.sources.sinks import table_row_counts as counts
    return counts({n: _t(spark, folder, n) for n in OPERATIONAL_TABLES})


def seed_conditions_if_empty(spark: SparkSession, folder: str, loaded_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """The diagnosis table, seeded from its own rows only if it were empty."""
    from wardstat.sources.sinks import seed_if_empty
    existing = _t(spark, folder, "medical_conditions")
    return seed_if_empty(existing, existing.drop("created_date"), loaded_at)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.plans.refresh import SUMMARY_TABLES, load_summary as summary
    return summary({n: _t(spark, folder, n) for n in SUMMARY_TABLES})


def register_views(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from wardstat.plans.refresh import register_views as register
    from wardstat.sources.schemas import OPERATIONAL_TABLES
    return register(spark, {n: _t(spark, folder, n) for n in OPERATIONAL_TABLES}, as_of)


def export_extracts(spark: SparkSession, folder: str, directory: str | None = None) -> DataFrame:
    """Every operational table as a headed CSV extract in a new folder."""
    from wardstat.session import scratch_dir
    from wardstat.sources.schemas import OPERATIONAL_TABLES
    from wardstat.sources.sinks import export_extracts as export
    directory = directory or scratch_dir(spark, "extracts")
    return export({n: partial(_t, spark, folder, n) for n in OPERATIONAL_TABLES}, directory)


def dashboard_export(spark: SparkSession, folder: str, directory: str | None = None) -> DataFrame:
    from wardstat.plans.refresh import BASE_EXTRACTS, dashboard_export as export
    from wardstat.session import scratch_dir
    directory = directory or scratch_dir(spark, "dashboard")
    return export(StoredTables(spark, folder, BASE_EXTRACTS), directory)


def export_view_extracts(spark: SparkSession, folder: str, directory: str | None = None,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    from wardstat.plans.refresh import export_view_extracts as export
    from wardstat.session import scratch_dir
    from wardstat.sources.schemas import OPERATIONAL_TABLES
    directory = directory or scratch_dir(spark, "view-extracts")
    return export(StoredTables(spark, folder, OPERATIONAL_TABLES), directory, as_of)


def admissions_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the admissions table into ``target`` and return its rows."""
    from wardstat.plans.refresh import LOADED_ADMISSION_COLUMNS, load_admissions
    from wardstat.session import scratch_dir
    target = target or scratch_dir(spark, "admissions-load")
    loaded = load_admissions(_t(spark, folder, "admissions"), _t(spark, folder, "patients"), target)
    return loaded.select(*LOADED_ADMISSION_COLUMNS)


def nightly_refresh(spark: SparkSession, folder: str, target: str | None = None,
                    extracts_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    from wardstat.plans.refresh import nightly_refresh as refresh
    from wardstat.session import scratch_dir
    target = target or scratch_dir(spark, "refresh")
    extracts_dir = extracts_dir or scratch_dir(spark, "refresh-extracts")
    return refresh(spark, folder, target, extracts_dir, as_of)


def validate_and_split_admissions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write clean and quarantined stays under ``target``; return the quarantine."""
    from wardstat.session import scratch_dir
    target = target or scratch_dir(spark, "validated")
    return quality.split_admissions(
        _t(spark, folder, "admissions"), _t(spark, folder, "patients"), _t(spark, folder, "hospitals"),
        _t(spark, folder, "departments"), _t(spark, folder, "medical_conditions"),
        f"{target}/admissions.parquet", f"{target}/admissions_quarantine.parquet").select("admission_id", "reasons")


def write_deduplicated_admissions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write one row per stay to ``target`` and return the table as written."""
    from wardstat.session import scratch_dir
    from wardstat.sources.sinks import overwrite_table
    target = target or scratch_dir(spark, "deduplicated")
    overwrite_table(quality.deduplicate_admissions(_t(spark, folder, "admissions")), target, "admissions")
    return load_table(spark, target, "admissions")


# -- care paths -----------------------------------------------------------------------------

def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return pathways.patient_timeline(*(_t(spark, folder, n) for n in (
        "admissions", "patient_procedures", "patient_medications", "lab_results", "billing")))


def daily_bed_census(spark: SparkSession, folder: str, as_of=pathways.START_OF_2025) -> DataFrame:
    return pathways.daily_bed_census(_t(spark, folder, "hospitals"), _t(spark, folder, "admissions"), as_of)


def readmission_free_curve(spark: SparkSession, folder: str, as_of=pathways.START_OF_2025) -> DataFrame:
    return pathways.readmission_free_curve(_t(spark, folder, "admissions"), _t(spark, folder, "medical_conditions"), as_of)


def hospital_readmission_adjusted(spark: SparkSession, folder: str, as_of=pathways.START_OF_2025) -> DataFrame:
    return pathways.hospital_readmission_adjusted(_t(spark, folder, "hospitals"), _t(spark, folder, "admissions"),
                                                  _t(spark, folder, "medical_conditions"), as_of)


def admissions_forecast(spark: SparkSession, folder: str, as_of: str = "2024-12-01") -> DataFrame:
    """Expected admissions per hospital for the 30 days from ``as_of`` on."""
    from wardstat.plans.forecast import admissions_forecast as forecast
    return forecast(_t(spark, folder, "hospitals"), _t(spark, folder, "admissions"), as_of)


def deidentified_stays(spark: SparkSession, folder: str, target: str | None = None,
                       secret: str | None = None) -> DataFrame:
    """Write the research extract as a table under ``target`` and return it as written."""
    from wardstat.session import scratch_dir
    from wardstat.sources.sinks import overwrite_table
    target = target or scratch_dir(spark, "research")
    stays = pathways.deidentified_stays(_t(spark, folder, "admissions"), _t(spark, folder, "patients"),
                                        _t(spark, folder, "medical_conditions"), secret)
    overwrite_table(stays, target, "deidentified_stays")
    return load_table(spark, target, "deidentified_stays", stays.schema)


# -- streaming -----------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    from wardstat.session import scratch_dir
    root = scratch_dir(spark, name)
    return f"{root}/state", f"{root}/checkpoint"


def stream_ingest_admissions(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.streaming.jobs import ingest_admissions
    state, checkpoint = _stream_dirs(spark, "stream-ingest")
    return ingest_admissions(spark, folder, f"{state}/admissions", f"{state}/quarantine", checkpoint)


def stream_daily_admissions(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.streaming.jobs import daily_admissions
    return daily_admissions(spark, folder, *_stream_dirs(spark, "stream-daily"))


def stream_readmission_labels(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.streaming.jobs import readmission_labels
    return readmission_labels(spark, folder, *_stream_dirs(spark, "stream-labels"))


def stream_hospital_census(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.streaming.jobs import hospital_census
    return hospital_census(spark, folder, *_stream_dirs(spark, "stream-census"))


def stream_billing_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.streaming.jobs import billing_status_totals
    return billing_status_totals(spark, folder, *_stream_dirs(spark, "stream-billing"))


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.streaming.jobs import monthly_revenue as revenue
    return revenue(spark, folder, *_stream_dirs(spark, "stream-revenue"))


def stream_abnormal_lab_counts(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.streaming.jobs import abnormal_lab_counts
    return abnormal_lab_counts(spark, folder, *_stream_dirs(spark, "stream-labs"))


# -- model --------------------------------------------------------------------------------

RISK_TABLES = ["admissions", "medical_conditions", "patient_procedures", "patient_medications", "lab_results",
               "patient_medical_history"]


def readmission_risk_model(spark: SparkSession, folder: str, as_of=pathways.START_OF_2025) -> DataFrame:
    """The chance that the patient returns within 30 days, for every stay that ended alive."""
    from wardstat.plans.model import readmission_risk_model as train
    return train(*(_t(spark, folder, n) for n in RISK_TABLES), as_of)[0]


def readmission_risk_explanations(spark: SparkSession, folder: str, as_of=pathways.START_OF_2025) -> DataFrame:
    """What each feature adds to every stay's predicted risk."""
    from wardstat.plans.model import readmission_risk_explanations as explain
    return explain(*(_t(spark, folder, n) for n in RISK_TABLES), as_of)


def readmission_index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay, whether and when the patient is admitted again after discharge."""
    from wardstat.operators.readmissions import readmission_index_labels as index_labels
    return index_labels(_t(spark, folder, "admissions"))


def admission_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.plans.clinical import admission_type_profile as profile
    return profile(_t(spark, folder, "admissions"))


def lab_test_volume(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.plans.clinical import lab_test_volume as volume
    return volume(_t(spark, folder, "lab_results"), _t(spark, folder, "admissions"))
