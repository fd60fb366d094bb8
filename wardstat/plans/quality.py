"""Data-quality checks the source no longer enforces.

The operational database dropped its foreign keys, so references may point
at nothing.  These plans find such rows instead of assuming integrity.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.session import checkpoint_root


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in the listed order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


ADMISSION_CHECKS = ["unknown_patient", "unknown_hospital", "unknown_department",
                    "department_of_other_hospital", "unknown_diagnosis", "discharge_before_admission"]


def admission_checks(admissions: DataFrame, patients: DataFrame, hospitals: DataFrame,
                     departments: DataFrame, medical_conditions: DataFrame) -> DataFrame:
    """Every distinct stay with the list of checks it fails (possibly empty).

    Each reference is resolved by a left join against the parent's key
    column only; the dimension keys are unique, so no join fans out.
    """
    stays = admissions.dropDuplicates(["admission_id"])
    p = patients.select(F.col("patient_id").alias("_p"))
    h = hospitals.select(F.col("hospital_id").alias("_h"))
    d = departments.select(F.col("department_id").alias("_d"), F.col("hospital_id").alias("_dh"))
    c = medical_conditions.select(F.col("condition_id").alias("_c"))
    j = stays.join(p, stays["patient_id"] == p["_p"], "left") \
        .join(h, F.col("hospital_id") == F.col("_h"), "left") \
        .join(d, F.col("department_id") == F.col("_d"), "left") \
        .join(c, F.col("primary_diagnosis_id") == F.col("_c"), "left")
    checks = [
        ("unknown_patient", F.col("_p").isNull()),
        ("unknown_hospital", F.col("_h").isNull()),
        ("unknown_department", F.col("department_id").isNotNull() & F.col("_d").isNull()),
        ("department_of_other_hospital", F.col("_d").isNotNull() & ~F.col("_dh").eqNullSafe(F.col("hospital_id"))),
        ("unknown_diagnosis", F.col("_c").isNull()),
        ("discharge_before_admission", F.coalesce(F.col("discharge_date") < F.col("admission_date"), F.lit(False))),
    ]
    return j.withColumn("reasons", _reasons(checks)).drop("_p", "_h", "_d", "_dh", "_c")


def admission_failures(admissions: DataFrame, patients: DataFrame, hospitals: DataFrame,
                       departments: DataFrame, medical_conditions: DataFrame) -> DataFrame:
    """Stays failing at least one check, with the failed check names."""
    checked = admission_checks(admissions, patients, hospitals, departments, medical_conditions)
    return checked.filter(F.size("reasons") > 0).select("admission_id", "reasons")


def split_admissions(admissions: DataFrame, patients: DataFrame, hospitals: DataFrame,
                     departments: DataFrame, medical_conditions: DataFrame,
                     clean_path: str, quarantine_path: str) -> DataFrame:
    """Write passing stays to ``clean_path`` and failing stays with their
    reasons to ``quarantine_path``; clean plus quarantined stays are all
    distinct stays.  The checks run once: the checked frame is checkpointed
    before the two writes.  Returns the quarantine table as written."""
    checkpoint_root(admissions.sparkSession)
    checked = admission_checks(admissions, patients, hospitals, departments, medical_conditions) \
        .checkpoint(eager=True)
    checked.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
    checked.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    spark = admissions.sparkSession
    return spark.read.parquet(quarantine_path)


# (child table, child column, parent table, parent column)
RELATIONS = [
    ("departments", "hospital_id", "hospitals", "hospital_id"),
    ("admissions", "patient_id", "patients", "patient_id"),
    ("admissions", "hospital_id", "hospitals", "hospital_id"),
    ("admissions", "department_id", "departments", "department_id"),
    ("admissions", "primary_diagnosis_id", "medical_conditions", "condition_id"),
    ("admissions", "previous_admission_id", "admissions", "admission_id"),
    ("billing", "admission_id", "admissions", "admission_id"),
    ("lab_results", "admission_id", "admissions", "admission_id"),
    ("patient_procedures", "admission_id", "admissions", "admission_id"),
    ("patient_medications", "admission_id", "admissions", "admission_id"),
    ("patient_medical_history", "patient_id", "patients", "patient_id"),
    ("patient_medical_history", "condition_id", "medical_conditions", "condition_id"),
]


def referential_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference 'child.column->parent.column': child rows with a value,
    orphan rows whose value matches no parent value exactly, and distinct
    orphan values.

    All references are checked in one plan: child values are counted per
    (relation, value) and parent keys are collected per parent column, both
    keyed by text (a bigint key and its decimal text identify each other
    exactly), then one join and one aggregate report every relation.
    """
    values, keys = None, None
    parents = {}
    for child, ccol, parent, pcol in RELATIONS:
        name = f"{child}.{ccol}->{parent}.{pcol}"
        target = f"{parent}.{pcol}"
        part = tables[child].filter(F.col(ccol).isNotNull()).select(
            F.lit(name).alias("relation"), F.lit(target).alias("target"), F.col(ccol).cast("string").alias("v"))
        values = part if values is None else values.unionByName(part)
        parents[target] = (parent, pcol)
    for target, (parent, pcol) in parents.items():
        part = tables[parent].filter(F.col(pcol).isNotNull()).select(
            F.lit(target).alias("target"), F.col(pcol).cast("string").alias("v"))
        keys = part if keys is None else keys.unionByName(part)
    counted = values.groupBy("relation", "target", "v").agg(F.count(F.lit(1)).alias("n"))
    known = keys.distinct().withColumn("known", F.lit(True))
    orphan = F.col("known").isNull()
    stats = counted.join(known, ["target", "v"], "left").groupBy("relation").agg(
        F.sum("n").cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).cast("long").alias("orphan_values"),
    )
    names = values.sparkSession.createDataFrame(
        [(f"{c}.{cc}->{p}.{pc}",) for c, cc, p, pc in RELATIONS], "relation string")
    return names.join(stats, "relation", "left").select(
        "relation",
        F.coalesce("child_rows", F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce("orphan_values", F.lit(0)).cast("long").alias("orphan_values"),
    )


def validate_billing_shares(billing: DataFrame) -> DataFrame:
    """Bills whose shares do not add up to the charge exactly, or whose
    payment date contradicts the status or the bill date."""
    total = F.col("total_charges")
    ins = F.col("insurance_covered")
    pat = F.col("patient_responsibility")
    status = F.col("payment_status")
    paid_on = F.col("payment_date")
    diff = (ins + pat - total).cast("decimal(15,2)")
    checks = [
        ("share_mismatch", total.isNotNull() & ins.isNotNull() & pat.isNotNull() & (ins + pat != total)),
        ("paid_without_date", F.coalesce(status == "Paid", F.lit(False)) & paid_on.isNull()),
        ("date_without_paid", paid_on.isNotNull() & ~F.coalesce(status == "Paid", F.lit(False))),
        ("paid_before_billed", F.coalesce(paid_on < F.col("billing_date"), F.lit(False))),
    ]
    return billing.select("billing_id", diff.alias("difference"), _reasons(checks).alias("reasons")) \
        .filter(F.size("reasons") > 0)


def deduplicate_admissions(admissions: DataFrame) -> DataFrame:
    """One row per admission_id, values unchanged; re-sent copies are
    identical, so any copy is kept.  Idempotent."""
    return admissions.dropDuplicates(["admission_id"])
