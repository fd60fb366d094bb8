"""Hand-built cases for the analytic views: boundaries and quirks that the
real tables may not exercise."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tests.stays import admissions_frame, ts
from wardstat.plans import exports, views
from wardstat.sources.schemas import BILLING, DEPARTMENTS, HOSPITALS, MEDICAL_CONDITIONS, PATIENTS, \
    PATIENT_MEDICAL_HISTORY, PATIENT_PROCEDURES

AS_OF = date(2024, 12, 31)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def conditions(spark):
    return frame(spark, MEDICAL_CONDITIONS, [
        {"condition_id": "C1", "condition_name": "One", "category": "Cat A"},
        {"condition_id": "C2", "condition_name": "Two", "category": "Cat B"},
    ])


def hospitals(spark, beds=(100, 0)):
    return frame(spark, HOSPITALS, [
        {"hospital_id": i + 1, "hospital_name": f"H{i + 1}", "city": "X", "state": "NY", "total_beds": b}
        for i, b in enumerate(beds)])


def bill(bid, aid, amount):
    return {"billing_id": bid, "admission_id": aid, "total_charges": Decimal(amount),
            "billing_date": date(2024, 6, 1)}


def test_hospital_kpis_weights_stays_by_bills_and_drops_idle(spark):
    a = admissions_frame(spark, [
        {"admission_id": 1, "patient_id": 1, "admission_date": ts(100), "length_of_stay_days": 2},
        {"admission_id": 2, "patient_id": 2, "admission_date": ts(110), "length_of_stay_days": 4,
         "readmission_within_30days": 1},
    ])
    b = frame(spark, BILLING, [bill(1, 2, "10.00"), bill(2, 2, "20.00")])
    row = views.hospital_kpis(hospitals(spark), a, b, AS_OF).collect()
    assert len(row) == 1 and row[0].hospital_id == 1
    r = row[0]
    assert r.total_admissions == 2 and r.readmission_rate_30day == 66.67
    assert r.avg_length_of_stay == round((2 + 4 + 4) / 3, 2)
    assert r.avg_charges_per_admission == 15.0 and r.total_revenue == 30.0
    e1 = {x.hospital_id: x for x in exports.export_hospital_kpis(hospitals(spark), a, b).collect()}
    assert e1[2].total_admissions == 0 and e1[2].readmission_rate_30day is None


def test_readmission_by_diagnosis_needs_ten_joined_rows(spark):
    rows = [{"admission_id": i, "patient_id": i, "admission_date": ts(200), "primary_diagnosis_id": "C1"}
            for i in range(9)]
    rows += [{"admission_id": 100 + i, "patient_id": i, "admission_date": ts(200), "primary_diagnosis_id": "C2"}
             for i in range(10)]
    empty = frame(spark, BILLING, [])
    out = views.readmission_by_diagnosis(admissions_frame(spark, rows), conditions(spark), empty, AS_OF).collect()
    assert [r.condition_name for r in out] == ["Two"]


def test_patient_journey_chain_fork_orphan_and_unknown_diagnosis(spark):
    rows = [{"admission_id": 1, "patient_id": 1, "admission_date": ts(0), "discharge_date": ts(1)}]
    for i in range(2, 13):   # a chain of 12 stays
        rows.append({"admission_id": i, "patient_id": 1, "admission_date": ts(i * 10),
                     "discharge_date": ts(i * 10 + 1), "previous_admission_id": i - 1})
    rows += [
        {"admission_id": 50, "patient_id": 2, "admission_date": ts(0), "discharge_date": ts(2)},
        {"admission_id": 51, "patient_id": 2, "admission_date": ts(5), "previous_admission_id": 50},
        {"admission_id": 52, "patient_id": 2, "admission_date": ts(6), "previous_admission_id": 50},
        {"admission_id": 60, "patient_id": 3, "admission_date": ts(5), "previous_admission_id": 999},
        {"admission_id": 70, "patient_id": 4, "admission_date": ts(0), "discharge_date": ts(1)},
        {"admission_id": 71, "patient_id": 4, "admission_date": ts(3), "primary_diagnosis_id": "c1 ",
         "previous_admission_id": 70},
        {"admission_id": 72, "patient_id": 4, "admission_date": ts(9), "previous_admission_id": 71},
    ]
    out = {r.admission_id: r for r in views.patient_journey(admissions_frame(spark, rows), conditions(spark)).collect()}
    assert sorted(i for i in out if i < 50) == list(range(1, 11))
    assert out[10].admission_number == 10 and out[2].days_since_last_admission == 19
    assert out[1].previous_admission_id is None and out[1].days_since_last_admission is None
    assert out[51].admission_number == out[52].admission_number == 2
    assert 60 not in out and 71 not in out and 72 not in out and 70 in out


def test_readmission_risk_factor_age_bands(spark):
    ages = [17, 39, 40, 60, 75, None]
    rows = [{"admission_id": i, "patient_id": i, "admission_date": ts(0), "patient_age_at_admission": a}
            for i, a in enumerate(ages)]
    procs = frame(spark, PATIENT_PROCEDURES, [])
    out = views.readmission_risk_factors(admissions_frame(spark, rows), conditions(spark),
                                         frame(spark, BILLING, []), procs).collect()
    assert {r.age_group: r.total_admissions for r in out} == {"18-39": 2, "40-59": 1, "60-74": 1, "75+": 2}


def test_monthly_revenue_growth_skips_missing_months(spark):
    a = admissions_frame(spark, [
        {"admission_id": 1, "patient_id": 1, "department_id": 10, "admission_date": datetime(2024, 1, 5)},
        {"admission_id": 2, "patient_id": 1, "department_id": 10, "admission_date": datetime(2024, 3, 5)},
    ])
    b = frame(spark, BILLING, [bill(1, 1, "100.00"), bill(2, 2, "150.00")])
    d = frame(spark, DEPARTMENTS, [{"department_id": 10, "hospital_id": 1, "department_name": "ICU",
                                    "total_beds": 10}])
    out = {r.year_month: r for r in views.monthly_revenue(a, d, hospitals(spark), b, AS_OF).collect()}
    assert out["2024-01"].revenue_growth_pct is None and out["2024-03"].revenue_growth_pct == 50.0


def test_payment_metrics_merges_equal_names(spark):
    h = frame(spark, HOSPITALS, [{"hospital_id": 1, "hospital_name": "Same"}, {"hospital_id": 2, "hospital_name": "Same"}])
    a = admissions_frame(spark, [{"admission_id": 1, "patient_id": 1, "hospital_id": 1, "admission_date": ts(0)},
                                 {"admission_id": 2, "patient_id": 2, "hospital_id": 2, "admission_date": ts(0)}])
    b = frame(spark, BILLING, [
        {**bill(1, 1, "100.00"), "patient_responsibility": Decimal("20.00"), "payment_status": "Partial"},
        {**bill(2, 2, "100.00"), "patient_responsibility": Decimal("30.00"), "payment_status": "Partial"},
    ])
    out = views.payment_metrics(b, a, h, AS_OF).collect()
    assert len(out) == 1 and out[0].num_bills == 2 and out[0].outstanding_amount == 50.0


def test_los_quartiles_fences_and_single_value_deviation(spark):
    rows = [{"admission_id": i, "patient_id": i, "admission_date": ts(200), "length_of_stay_days": s}
            for i, s in enumerate([1, 2, 4, 9])]
    rows.append({"admission_id": 99, "patient_id": 99, "admission_date": ts(200), "length_of_stay_days": 3,
                 "primary_diagnosis_id": "C2"})
    out = {r.condition_name: r for r in views.los_analysis(admissions_frame(spark, rows), conditions(spark), AS_OF).collect()}
    one = out["One"]
    assert (one.q1_los, one.median_los, one.q3_los) == (1.75, 3.0, 5.25)
    assert (one.lower_outlier_threshold, one.upper_outlier_threshold) == (-3.5, 10.5)
    assert out["Two"].std_dev == 0.0


def test_daily_trends_count_rows_not_days(spark):
    start = datetime(2023, 1, 1)
    rows = [{"admission_id": i, "patient_id": i, "admission_date": start + timedelta(days=2 * i)}
            for i in range(366)]
    out = views.daily_admission_trends(admissions_frame(spark, rows), date(2025, 1, 1), ordered=False) \
        .filter(F.col("admissions_prior_year").isNotNull()).collect()
    assert len(out) == 1


def test_high_risk_score_with_and_without_fan_out(spark):
    p = frame(spark, PATIENTS, [{"patient_id": 1, "first_name": "Ann", "last_name": None,
                                 "date_of_birth": date(1954, 6, 1)}])
    a = admissions_frame(spark, [{"admission_id": 1, "patient_id": 1, "admission_date": ts(300),
                                  "length_of_stay_days": 6, "icu_stay_flag": 1, "readmission_within_30days": 1}])
    h = frame(spark, PATIENT_MEDICAL_HISTORY, [{"patient_id": 1, "condition_id": c} for c in ["C1", "C2", "C3"]])
    b = frame(spark, BILLING, [])
    fan = views.high_risk_patients(p, a, h, b, AS_OF).first()
    flat = views.high_risk_patients(p, a, h, b, AS_OF, fan_out=False).first()
    assert fan.current_age == 70 and fan.patient_name == "Ann "
    assert fan.risk_score == 4 + 45 + 30 + 15 + 10 + 10 == 114
    assert flat.risk_score == 4 + 15 + 10 + 15 + 10 + 10 == 64


def test_capacity_with_zero_beds_is_null_not_an_error(spark):
    d = frame(spark, DEPARTMENTS, [{"department_id": 10, "hospital_id": 1, "department_name": "ICU",
                                    "total_beds": 0}])
    a = admissions_frame(spark, [{"admission_id": 1, "patient_id": 1, "department_id": 10,
                                  "admission_date": ts(300), "length_of_stay_days": 4}])
    r = views.capacity_metrics(hospitals(spark), d, a, AS_OF).first()
    assert r.occupancy_rate is None and r.bed_turnover_ratio is None and r.avg_available_beds is None
    assert r.potential_additional_admissions == -1.0
