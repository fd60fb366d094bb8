"""Per-stay derivations: stay fields, pricing and feature rows.

These are the business rules of the stay and bill generator, re-aimed as
transforms of existing tables: what a simulator drew at random is an input
column here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.dates import whole_days
from wardstat.plans.views import charge_variants, distinct_child_counts


def derive_stay_fields(admissions: DataFrame, patients: DataFrame, derive_missing: bool = True) -> DataFrame:
    """Stay length, discharge time, age at admission, bounded ICU days and
    disposition for every distinct stay.

    length_of_stay_days is at least 1.  With ``derive_missing`` a NULL length
    comes from the dates and a NULL discharge from admission + length; a
    supplied discharge is never changed (deaths are discharged early whatever
    the length says).  Age is floor(days from birth to the admission day / 365).
    ICU days are 0 unless the ICU flag is set and the stay is longer than a
    day, else the stored value kept within 1..floor(length / 2).
    """
    stays = admissions.dropDuplicates(["admission_id"])
    births = patients.select("patient_id", "date_of_birth")
    j = stays.join(births, "patient_id", "left")
    stored = F.col("length_of_stay_days")
    if derive_missing:
        from_dates = whole_days(F.col("admission_date"), F.col("discharge_date"))
        los = F.greatest(F.lit(1), F.coalesce(stored, from_dates))
        los = F.when(stored.isNull() & from_dates.isNull(), F.lit(None)).otherwise(los)
    else:
        los = F.when(stored.isNotNull(), F.greatest(F.lit(1), stored))
    j = j.withColumn("_los", los.cast("int"))
    if derive_missing:
        discharge = F.coalesce(F.col("discharge_date"),
                               F.timestamp_add("DAY", F.col("_los"), F.col("admission_date")))
    else:
        discharge = F.col("discharge_date")
    age_days = F.datediff(F.to_date("admission_date"), F.col("date_of_birth"))
    icu = F.when(
        (F.col("icu_stay_flag") == 1) & (F.col("_los") > 1),
        F.least(F.greatest(F.col("icu_days"), F.lit(1)), F.floor(F.col("_los") / 2).cast("int")),
    ).otherwise(F.lit(0))
    disposition = F.when(F.col("mortality_flag") == 1, F.lit("Expired")).otherwise(F.col("discharge_disposition"))
    return j.withColumn("length_of_stay_days", F.col("_los")) \
        .withColumn("discharge_date", discharge.cast("timestamp_ntz")) \
        .withColumn("patient_age_at_admission", F.floor(age_days / 365).cast("int")) \
        .withColumn("icu_days", icu.cast("int")) \
        .withColumn("discharge_disposition", disposition) \
        .drop("_los", "date_of_birth")


STAY_FIELD_COLUMNS = ["admission_id", "length_of_stay_days", "discharge_date",
                      "patient_age_at_admission", "icu_days", "discharge_disposition"]

BILL_COLUMNS = ["admission_id", "total_charges", "insurance_covered", "patient_responsibility",
                "payment_status", "billing_date", "payment_date"]


def price_admissions(priced_inputs: DataFrame, per_day: int = 2500, icu_rate: int = 5000,
                     icu_basis: str = "flag") -> DataFrame:
    """One bill per stay from its charge inputs.

    ``priced_inputs`` holds one row per stay with length_of_stay_days,
    icu_stay_flag, icu_days, admission_date, discharge_date and the inputs
    ancillary_charges decimal(14,2), coverage_rate decimal(5,4),
    payment_status and payment_delay_days.

    total = per_day x stay + ICU surcharge + ancillary, where the surcharge
    is ``icu_rate`` once per ICU stay (``icu_basis="flag"``) or per ICU day
    (``"days"``); NULL when the stay length is unknown.  The insurer pays
    coverage x total rounded half away from zero to cents and the patient
    the remainder, so the shares add up exactly.  Bills are dated on the
    discharge day, else the admission day; paid bills are paid
    ``payment_delay_days`` later.
    """
    if icu_basis not in ("flag", "days"):
        raise ValueError("icu_basis must be 'flag' or 'days'")
    icu_units = F.col("icu_stay_flag") if icu_basis == "flag" else F.col("icu_days")
    money = "decimal(14,2)"
    total = (F.lit(per_day).cast("decimal(10,0)") * F.col("length_of_stay_days")
             + F.lit(icu_rate).cast("decimal(10,0)") * F.coalesce(icu_units, F.lit(0))
             + F.col("ancillary_charges")).cast(money)
    total = F.when(F.col("length_of_stay_days").isNotNull(), total)
    df = priced_inputs.withColumn("total_charges", total)
    insurer = F.round(F.col("total_charges") * F.col("coverage_rate"), 2).cast(money)
    df = df.withColumn("insurance_covered", insurer) \
        .withColumn("patient_responsibility", (F.col("total_charges") - F.col("insurance_covered")).cast(money))
    billed_on = F.to_date(F.coalesce(F.col("discharge_date"), F.col("admission_date")))
    df = df.withColumn("billing_date", billed_on) \
        .withColumn("payment_date", F.when(F.col("payment_status") == "Paid",
                                           F.date_add(F.col("billing_date"), F.col("payment_delay_days"))))
    return df.select(*BILL_COLUMNS)


FEATURE_COLUMNS = ["admission_id", "patient_id", "readmission_within_30days", "patient_age_at_admission",
                   "length_of_stay_days", "icu_stay_flag", "icu_days", "diagnosis_category",
                   "total_charges", "num_procedures", "num_medications", "abnormal_labs"]


def admission_features(admissions: DataFrame, medical_conditions: DataFrame, billing: DataFrame,
                       patient_procedures: DataFrame, patient_medications: DataFrame,
                       lab_results: DataFrame) -> DataFrame:
    """Per-stay feature rows: one per (stay, distinct total_charges value of
    its bills, NULL counting as one value); an unbilled stay has one row with
    NULL charges.

    Each child table is reduced to one row per admission_id with its
    distinct count before it meets the stays, so no join fans out and every
    join runs on the admission_id partitioning.  abnormal_labs counts
    distinct lab results whose flag is present and not exactly 'Normal'.
    """
    stays = admissions.select("admission_id", "patient_id", "readmission_within_30days",
                              "patient_age_at_admission", "length_of_stay_days", "icu_stay_flag",
                              "icu_days", "primary_diagnosis_id").dropDuplicates(["admission_id"])
    mc = medical_conditions.select("condition_id", F.col("category").alias("diagnosis_category"))
    procs = distinct_child_counts(patient_procedures, "procedure_id", "num_procedures")
    meds = distinct_child_counts(patient_medications, "medication_id", "num_medications")
    flag = F.col("abnormal_flag")
    labs = distinct_child_counts(lab_results, "lab_result_id", "abnormal_labs",
                                 flag.isNotNull() & (flag != "Normal"))
    charges = billing.select("admission_id", "total_charges").distinct()
    j = stays.join(mc, stays["primary_diagnosis_id"] == mc["condition_id"]) \
        .join(charges, "admission_id", "left") \
        .join(procs, "admission_id", "left") \
        .join(meds, "admission_id", "left") \
        .join(labs, "admission_id", "left")
    return j.select(
        *FEATURE_COLUMNS[:8], "total_charges",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("num_procedures", "num_medications", "abnormal_labs")],
    )


__all__ = ["derive_stay_fields", "price_admissions", "admission_features", "charge_variants"]
