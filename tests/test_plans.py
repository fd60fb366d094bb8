"""Physical plan checks: date filters reach the Parquet scan, no Python UDF
runs in the views, and no plan pairs rows without a join key."""

import pytest

from wardstat import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


VIEWS = ["hospital_kpis", "department_performance", "readmission_by_diagnosis", "monthly_revenue",
         "payment_metrics", "los_analysis", "icu_metrics", "daily_admission_trends", "seasonal_patterns",
         "high_risk_patients", "capacity_metrics", "readmission_risk_factors", "export_hospital_kpis",
         "export_monthly_revenue", "label_readmissions", "readmission_flag_audit", "admission_features"]


@pytest.mark.parametrize("name", VIEWS)
def test_no_python_and_no_pairing(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in text, operator


@pytest.mark.parametrize("name", ["hospital_kpis", "monthly_revenue", "los_analysis", "icu_metrics"])
def test_window_filter_reaches_the_scan(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    scans = [line for line in text.splitlines() if "admissions.parquet" in line and "PushedFilters" in line]
    assert scans and all("GreaterThanOrEqual(admission_date" in s for s in scans)


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(jobs.daily_admission_trends(spark, sf0001))
    scans = [line for line in text.splitlines() if "admissions.parquet" in line and "ReadSchema" in line]
    assert scans and all("ReadSchema: struct<admission_id:bigint,admission_date:timestamp_ntz>" in s for s in scans)


def test_payment_filter_on_bill_date_reaches_the_scan(spark, sf0001):
    assert "GreaterThanOrEqual(billing_date" in plan(jobs.payment_metrics(spark, sf0001))
