"""Declared schemas of the operational tables.

Tables are always read with these schemas, never inferred, so a CSV ZIP code
keeps its leading zero and a timestamp keeps its microseconds.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_M = T.DecimalType(14, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


HOSPITALS = _schema(
    ("hospital_id", _L), ("hospital_name", _S), ("address", _S), ("city", _S), ("state", _S),
    ("zip_code", _S), ("phone", _S), ("total_beds", _I), ("available_beds", _I),
    ("hospital_type", _S), ("trauma_level", _S), ("created_date", _TS),
)

DEPARTMENTS = _schema(
    ("department_id", _L), ("hospital_id", _L), ("department_name", _S), ("department_type", _S),
    ("head_physician", _S), ("total_beds", _I), ("available_beds", _I), ("created_date", _TS),
)

MEDICAL_CONDITIONS = _schema(
    ("condition_id", _S), ("condition_name", _S), ("icd10_code", _S), ("category", _S),
    ("severity_level", _S), ("description", _S), ("created_date", _TS),
)

PATIENTS = _schema(
    ("patient_id", _L), ("first_name", _S), ("last_name", _S), ("date_of_birth", _D),
    ("gender", _S), ("blood_type", _S), ("phone", _S), ("email", _S), ("address", _S),
    ("city", _S), ("state", _S), ("zip_code", _S), ("country", _S),
    ("emergency_contact_name", _S), ("emergency_contact_phone", _S),
    ("insurance_provider", _S), ("insurance_policy_number", _S),
)

ADMISSIONS = _schema(
    ("admission_id", _L), ("patient_id", _L), ("hospital_id", _L), ("department_id", _L),
    ("admission_date", _TS), ("discharge_date", _TS), ("admission_type", _S),
    ("admission_source", _S), ("primary_diagnosis_id", _S), ("secondary_diagnoses", _S),
    ("attending_physician", _S), ("length_of_stay_days", _I), ("patient_age_at_admission", _I),
    ("readmission_flag", _I), ("readmission_within_30days", _I), ("previous_admission_id", _L),
    ("discharge_disposition", _S), ("mortality_flag", _I), ("icu_stay_flag", _I),
    ("icu_days", _I), ("created_date", _TS),
)

BILLING = _schema(
    ("billing_id", _L), ("admission_id", _L), ("total_charges", _M), ("insurance_covered", _M),
    ("patient_responsibility", _M), ("payment_status", _S), ("billing_date", _D),
    ("payment_date", _D),
)

LAB_RESULTS = _schema(
    ("lab_result_id", _L), ("admission_id", _L), ("test_code", _S), ("result_value", T.DoubleType()),
    ("result_unit", _S), ("abnormal_flag", _S), ("collected_at", _TS), ("reported_at", _TS),
)

PATIENT_PROCEDURES = _schema(
    ("admission_id", _L), ("procedure_id", _L), ("procedure_date", _D), ("performed_by", _S),
)

PATIENT_MEDICATIONS = _schema(
    ("admission_id", _L), ("medication_id", _L), ("dosage", _S), ("route", _S), ("start_date", _D),
)

PATIENT_MEDICAL_HISTORY = _schema(
    ("patient_id", _L), ("condition_id", _S), ("diagnosed_date", _D),
)

SCHEMAS = {
    "hospitals": HOSPITALS,
    "departments": DEPARTMENTS,
    "medical_conditions": MEDICAL_CONDITIONS,
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "billing": BILLING,
    "lab_results": LAB_RESULTS,
    "patient_procedures": PATIENT_PROCEDURES,
    "patient_medications": PATIENT_MEDICATIONS,
    "patient_medical_history": PATIENT_MEDICAL_HISTORY,
}

OPERATIONAL_TABLES = list(SCHEMAS)

# Key columns of each table as the operational system guarantees them.
REQUIRED_COLUMNS = {
    "admissions": ["admission_id", "patient_id", "hospital_id", "admission_date",
                   "admission_type", "primary_diagnosis_id", "created_date"],
    "billing": ["billing_id", "admission_id", "billing_date"],
    "lab_results": ["lab_result_id", "admission_id"],
}
