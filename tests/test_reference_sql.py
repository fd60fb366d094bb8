"""Every library query with reference SQL returns the same rows as DuckDB
over the same tables, on the regular tables and on the odd ones (NULLs,
repeated rows, repeated keys)."""

import os

import pytest

from tests.compare import assert_same, duckdb_over
from wardstat import jobs
from wardstat.plans.reference_sql import available, reference_sql

JOB_FOR = {"load_table": "load_table_admissions", "deduplicate_admissions": "write_deduplicated_admissions"}
LIBRARY_QUERIES = [n for n in available() if hasattr(jobs, JOB_FOR.get(n, n))]
# Queries that write extracts or state run on the regular tables only.
WRITERS = {"export_extracts", "dashboard_export"}


def _job(name):
    return getattr(jobs, JOB_FOR.get(name, name))


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_matches_reference_sql(spark, sf001, duck, name):
    assert_same(_job(name)(spark, sf001), duck, reference_sql(name))


@pytest.mark.parametrize("name", [n for n in LIBRARY_QUERIES if n not in WRITERS and not n.startswith("stream_")])
def test_odd_tables_match_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    assert_same(_job(name)(spark, folder), duckdb_over(folder), reference_sql(name))


ORDERED = ["department_performance", "readmission_by_diagnosis", "patient_journey", "readmission_risk_factors",
           "monthly_revenue", "payment_metrics", "los_analysis", "icu_metrics", "daily_admission_trends",
           "seasonal_patterns", "high_risk_patients", "capacity_metrics", "export_readmission_by_diagnosis",
           "export_monthly_revenue"]
