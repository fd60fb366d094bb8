"""Small stay tables built by tests."""

from datetime import datetime, timedelta

from wardstat.sources.schemas import ADMISSIONS

BASE = datetime(2024, 1, 1)


def ts(days: float) -> datetime:
    return BASE + timedelta(days=days)


def admissions_frame(spark, rows):
    """Admissions from dicts; missing columns are NULL, flags default to 0."""
    defaults = {"readmission_flag": 0, "readmission_within_30days": 0, "mortality_flag": 0,
                "icu_stay_flag": 0, "icu_days": 0, "admission_type": "Emergency",
                "primary_diagnosis_id": "C1", "hospital_id": 1, "created_date": BASE}
    full = []
    for r in rows:
        rec = {**defaults, **r}
        full.append(tuple(rec.get(f.name) for f in ADMISSIONS.fields))
    return spark.createDataFrame(full, ADMISSIONS)
