"""Jobs that meet a missing or unreadable table, and the model after an export."""

import os

import pytest

from wardstat import jobs
from wardstat.plans.clinical import clean_label
from wardstat.sources.sinks import export_extracts, seed_table_if_empty
from wardstat.sources.tables import load_table


def test_missing_table_fails_only_its_own_extract(spark, sf0001, tmp_path):
    frames = {"hospitals": load_table(spark, sf0001, "hospitals"),
              "billing": lambda: load_table(spark, str(tmp_path / "absent"), "billing"),
              "departments": lambda: load_table(spark, sf0001, "departments")}
    got = {r.extract_name: r.ok for r in export_extracts(frames, str(tmp_path / "out")).collect()}
    assert got == {"hospitals": True, "billing": False, "departments": True}


def test_dashboard_and_view_exports_survive_a_missing_table(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "billing.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    dashboard = {r.extract_name: r.ok for r in jobs.dashboard_export(spark, str(tmp_path), str(tmp_path / "a")).collect()}
    assert {n for n, ok in dashboard.items() if not ok} == {"billing", "hospital_kpis", "monthly_revenue"}
    shown = {r.extract_name: r.ok for r in jobs.export_view_extracts(spark, str(tmp_path), str(tmp_path / "b")).collect()}
    assert {n for n, ok in shown.items() if ok} == {
        "patient_journey", "los_analysis", "daily_admission_trends", "seasonal_patterns", "capacity_metrics"}


def test_unreadable_table_is_never_seeded(spark, sf0001, tmp_path):
    seed = load_table(spark, sf0001, "medical_conditions")
    table = tmp_path / "medical_conditions.parquet"
    os.makedirs(table)
    (table / "part-0.parquet").write_text("not a table")  # deliberately damaged for the test
    with pytest.raises(Exception):
        seed_table_if_empty(spark, str(tmp_path), "medical_conditions", seed, "2024-01-01 00:00:00")
    assert [p.name for p in table.iterdir()] == ["part-0.parquet"]
    assert seed_table_if_empty(spark, str(tmp_path / "new"), "medical_conditions", seed, "2024-01-01 00:00:00")


def test_risk_model_scores_after_a_csv_export(spark, sf0001, tmp_path):
    export_extracts({"hospitals": load_table(spark, sf0001, "hospitals")}, str(tmp_path))
    assert jobs.readmission_risk_model(spark, sf0001).where("readmission_probability IS NOT NULL").count() > 0


def test_long_labels_are_kept_whole(spark):
    df = spark.createDataFrame([(" " + "aB" * 600_000,)], "t string")
    assert len(df.select(clean_label(df.t)).first()[0]) == 1_200_000
