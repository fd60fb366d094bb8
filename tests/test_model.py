"""The readmission model learns returns after discharge, judges itself on unseen patients and accounts for its scores."""

import math

import pytest

from tests.stays import admissions_frame, ts
from wardstat import jobs


def made_up_stays(spark):
    """Made-up patients: those with many ICU days return after ten days, half of the others after 60."""
    rows = []
    for p in range(300):
        icu = p % 3 == 0
        rows.append({"admission_id": 2 * p, "patient_id": p, "admission_date": ts(0), "discharge_date": ts(4),
                     "icu_days": 3 if icu else 0})
        if icu or p % 2:
            rows.append({"admission_id": 2 * p + 1, "patient_id": p, "admission_date": ts(14 if icu else 64),
                         "discharge_date": ts(70), "mortality_flag": p % 5 == 0})
    return admissions_frame(spark, [{**r, "mortality_flag": int(r.get("mortality_flag", 0))} for r in rows])


def test_contributions_add_up(spark, sf0001):
    rows = jobs.readmission_risk_explanations(spark, sf0001).collect()
    stays = {}
    for r in rows:
        stays.setdefault(r.admission_id, []).append(r)
    scores = {r.admission_id: r.readmission_probability for r in jobs.readmission_risk_model(spark, sf0001).collect()}
    assert stays.keys() == scores.keys()
    names, alike, total = {r.feature for r in rows}, {}, 0.0
    for stay, parts in stays.items():
        p = parts[0].probability
        assert {r.feature for r in parts} == names and len(parts) == len(names)
        assert parts[0].baseline + sum(r.contribution for r in parts) == pytest.approx(math.log(p / (1 - p)), abs=1e-6)
        assert scores[stay] == pytest.approx(p) and 0 < p < 1
        total += math.log(p / (1 - p))
        values = tuple(sorted((r.feature, str(r.feature_value)) for r in parts))
        assert alike.setdefault(values, p) == p
    assert total / len(stays) == pytest.approx(rows[0].baseline)
