"""Round trips through CSV extracts, Parquet tables and a JDBC database."""

import os
import tempfile
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.stays import admissions_frame, ts
from wardstat.sources.csv import HeaderMismatch, read_csv_extract, write_csv_extract
from wardstat.sources.extracts import import_extracts, import_partner_files
from wardstat.sources.schemas import HOSPITALS, MEDICAL_CONDITIONS, SCHEMAS
from wardstat.sources.sinks import (
    append_table,
    export_extracts,
    merge_by_key,
    overwrite_table,
    reload_tables,
    replace_tables,
    seed_if_empty,
    table_row_counts,
)
from wardstat.sources.stored import stored_tables
from wardstat.sources.tables import JdbcSource, load_table
from wardstat.sources.versions import ConcurrentLoad, Load


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple(str(v) for v in r))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wardstat-sinks-")


def odd_hospitals(spark):
    # Made-up hospitals with awkward text: leading zeros, spaces, quotes,
    # commas, a line break, an empty string and NULLs.
    data = [
        (1, "North, General", " 12 Main St ", "Townsend", "MA", "01382", "555", 100, None, "General", None,
         datetime(2022, 4, 5, 3, 33, 55, 289347)),
        (2, 'The "Best"', "Line one\nline two", "City", "NY", "00501", "", 0, 0, "Teaching", "II",
         datetime(2021, 1, 1)),
    ]
    return spark.createDataFrame(data, HOSPITALS)


def test_csv_round_trip_keeps_text_nulls_and_microseconds(spark, scratch):
    src = odd_hospitals(spark)
    assert write_csv_extract(src, f"{scratch}/h") == 2
    back = read_csv_extract(spark, f"{scratch}/h", HOSPITALS)
    assert rows(back) == rows(src)
    header = [f for f in os.listdir(f"{scratch}/h") if f.endswith(".csv")]
    with open(os.path.join(scratch, "h", header[0])) as fh:
        assert fh.readline().strip() == ",".join(c.upper() for c in HOSPITALS.fieldNames())


def test_csv_header_is_checked(spark, scratch):
    src = odd_hospitals(spark)
    write_csv_extract(src.drop("phone"), f"{scratch}/missing")
    with pytest.raises(HeaderMismatch):
        read_csv_extract(spark, f"{scratch}/missing", HOSPITALS)
    write_csv_extract(src.withColumn("extra", src.city), f"{scratch}/extra")
    with pytest.raises(HeaderMismatch):
        read_csv_extract(spark, f"{scratch}/extra", HOSPITALS)


def test_import_reports_a_bad_file_without_stopping(spark, scratch):
    write_csv_extract(odd_hospitals(spark), f"{scratch}/hospitals")
    write_csv_extract(odd_hospitals(spark), f"{scratch}/medical_conditions")   # wrong header
    out = {r.table_name: r for r in import_extracts(
        spark, {"hospitals": f"{scratch}/hospitals", "medical_conditions": f"{scratch}/medical_conditions"},
        f"{scratch}/tables").collect()}
    assert out["hospitals"].ok and out["hospitals"].row_count == 2
    assert not out["medical_conditions"].ok


def test_export_extracts_reports_each_table(spark, scratch):
    frames = {"hospitals": odd_hospitals(spark), "admissions": admissions_frame(spark, [
        {"admission_id": 1, "patient_id": 1, "admission_date": ts(0)}] * 3)}
    out = {r.extract_name: r for r in export_extracts(frames, scratch).collect()}
    assert out["hospitals"].row_count == 2 and out["admissions"].row_count == 3
    again = {r.extract_name: r for r in export_extracts(frames, scratch).collect()}
    assert again["admissions"].row_count == 3


def test_append_keeps_copies_and_fills_unlisted_columns(spark, scratch):
    first = admissions_frame(spark, [{"admission_id": 1, "patient_id": 1, "admission_date": ts(0)}])
    more = admissions_frame(spark, [{"admission_id": 2, "patient_id": 2, "admission_date": ts(1),
                                     "length_of_stay_days": 3}] * 2)
    overwrite_table(first, scratch, "admissions")
    append_table(more, scratch, "admissions", ["admission_id", "patient_id", "admission_date"])
    back = load_table(spark, scratch, "admissions")
    assert back.count() == 3
    assert {r.length_of_stay_days for r in back.collect()} == {None}


def test_reload_twice_gives_the_same_counts(spark, scratch):
    names = ["hospitals", "departments", "patients", "admissions", "billing"]
    frames = {n: spark.createDataFrame([], SCHEMAS[n]) for n in names}
    frames["hospitals"] = odd_hospitals(spark)
    overwrite_table(spark.createDataFrame([("C1", "One", "X", "Cat", "Mild", None, datetime(2020, 1, 1))],
                                          MEDICAL_CONDITIONS), scratch, "medical_conditions")
    first = {r.table_name: r.row_count for r in reload_tables(spark, frames, scratch).collect()}
    second = {r.table_name: r.row_count for r in reload_tables(spark, frames, scratch).collect()}
    assert first == second == {"hospitals": 2, "departments": 0, "patients": 0, "admissions": 0, "billing": 0,
                               "medical_conditions": 1}


def test_seed_only_when_empty(spark):
    seed = spark.createDataFrame([("C9", "Nine", "X", "Cat", "Mild", None)],
                                 "condition_id string, condition_name string, icd10_code string, category string, "
                                 "severity_level string, description string")
    existing = spark.createDataFrame([("C1", "One", "X", "Cat", "Mild", None, datetime(2020, 1, 1))],
                                     MEDICAL_CONDITIONS)
    assert rows(seed_if_empty(existing, seed, "2025-01-01 00:00:00")) == rows(existing)
    empty = spark.createDataFrame([], MEDICAL_CONDITIONS)
    seeded = seed_if_empty(empty, seed, "2025-01-01 00:00:00").collect()
    assert len(seeded) == 1 and seeded[0].created_date == datetime(2025, 1, 1)


def test_merge_is_idempotent(spark):
    target = admissions_frame(spark, [{"admission_id": 1, "patient_id": 1, "admission_date": ts(0),
                                       "length_of_stay_days": 1}])
    batch = admissions_frame(spark, [
        {"admission_id": 1, "patient_id": 1, "admission_date": ts(0), "length_of_stay_days": 5},
        {"admission_id": 2, "patient_id": 2, "admission_date": ts(3)},
        {"admission_id": 2, "patient_id": 2, "admission_date": ts(3)},
    ])
    once = merge_by_key(target, batch)
    twice = merge_by_key(once, batch)
    assert rows(once) == rows(twice)
    assert {r.admission_id: r.length_of_stay_days for r in once.collect()} == {1: 5, 2: None}


def test_row_counts_include_copies(spark):
    df = admissions_frame(spark, [{"admission_id": 1, "patient_id": 1, "admission_date": ts(0)}] * 4)
    assert table_row_counts({"admissions": df}).first().row_count == 4


def test_jdbc_round_trip_with_parallel_read_and_atomic_append(spark):
    url = f"jdbc:derby:memory:wardstat{uuid.uuid4().hex[:8]};create=true"
    db = JdbcSource(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                    partition_columns={"hospitals": ("hospital_id", 0, 10, 3)})
    src = spark.createDataFrame([(i, f"H{i}", None, "C", "NY", "01234", "5", i * 10, None, "General", None,
                                  datetime(2022, 1, 1, 1, 2, 3, 456789)) for i in range(1, 9)], HOSPITALS)
    overwrite_table(src, db, "hospitals")
    back = load_table(spark, db, "hospitals")
    assert back.rdd.getNumPartitions() == 3
    assert rows(back) == rows(src)
    append_table(src.limit(2), db, "hospitals", ["hospital_id", "hospital_name"])
    assert load_table(spark, db, "hospitals").count() == 10


def test_jdbc_ad_hoc_query_runs_in_the_database(spark):
    from wardstat.sources.tables import run_query
    url = f"jdbc:derby:memory:wardstatq{uuid.uuid4().hex[:8]};create=true"
    db = JdbcSource(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    src = spark.createDataFrame([(i, f"H{i}", None, "C", "NY", "01234", "5", i * 10, None, "General", None,
                                  datetime(2022, 1, 1)) for i in range(1, 5)], HOSPITALS)
    overwrite_table(src, db, "hospitals")
    out = run_query(spark, 'SELECT COUNT(*) AS n, SUM("total_beds") AS beds FROM hospitals', source=db).first()
    assert (int(out[0]), int(out[1])) == (4, 100)


def test_split_keeps_every_stay_once(spark, scratch):
    from wardstat.plans.quality import split_admissions
    from wardstat.sources.schemas import DEPARTMENTS, PATIENTS
    # Made-up stays: one clean, one with an unknown patient and a discharge before admission.
    a = admissions_frame(spark, [
        {"admission_id": 1, "patient_id": 1, "admission_date": ts(1), "discharge_date": ts(2)},
        {"admission_id": 2, "patient_id": 9, "admission_date": ts(5), "discharge_date": ts(3)},
        {"admission_id": 2, "patient_id": 9, "admission_date": ts(5), "discharge_date": ts(3)},
    ])
    p = spark.createDataFrame([(1,) + (None,) * 16], PATIENTS)
    h = spark.createDataFrame([(1,) + (None,) * 11], HOSPITALS)
    d = spark.createDataFrame([], DEPARTMENTS)
    mc = spark.createDataFrame([("C1", "One", "X", "Cat", "Mild", None, datetime(2020, 1, 1))], MEDICAL_CONDITIONS)
    q = split_admissions(a, p, h, d, mc, f"{scratch}/clean", f"{scratch}/quarantine")
    clean = spark.read.parquet(f"{scratch}/clean")
    assert [r.admission_id for r in clean.collect()] == [1]
    bad = q.collect()
    assert len(bad) == 1 and bad[0].reasons == ["unknown_patient", "discharge_before_admission"]


def test_lower_case_headers_read_the_same(spark, scratch):
    from wardstat.sources.csv import CSV_OPTIONS
    src = odd_hospitals(spark)
    writer = src.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(f"{scratch}/lower")
    assert rows(read_csv_extract(spark, f"{scratch}/lower", HOSPITALS)) == rows(src)


def test_deduplication_is_idempotent(spark):
    from wardstat.plans.quality import deduplicate_admissions
    row = {"admission_id": 1, "patient_id": 1, "admission_date": ts(0)}
    once = deduplicate_admissions(admissions_frame(spark, [row, row, {**row, "admission_id": 2}]))
    assert once.count() == 2
    assert rows(deduplicate_admissions(once)) == rows(once)


def breaks_off(column):
    return F.when(F.col(column) >= 0, F.raise_error("the source broke off").cast("int"))


def two_stays(spark, first):
    return admissions_frame(spark, [{"admission_id": first + i, "patient_id": 1, "admission_date": ts(0),
                                     "length_of_stay_days": 3} for i in range(2)])


def jdbc_database():
    return JdbcSource(f"jdbc:derby:memory:wardstat{uuid.uuid4().hex[:8]};create=true",
                      {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


@pytest.mark.parametrize("kind", ["parquet", "jdbc"])
def test_failed_loads_leave_the_old_rows(spark, scratch, kind):
    target = scratch if kind == "parquet" else jdbc_database()
    overwrite_table(two_stays(spark, 1), target, "admissions")
    broken = two_stays(spark, 5).withColumn("length_of_stay_days", breaks_off("length_of_stay_days"))
    ids = lambda: sorted(r.admission_id for r in load_table(spark, target, "admissions").collect())
    with pytest.raises(Exception, match="broke off"):
        overwrite_table(broken, target, "admissions")
    with pytest.raises(Exception, match="broke off"):
        append_table(broken, target, "admissions", broken.columns)
    assert ids() == [1, 2]
    append_table(two_stays(spark, 7), target, "admissions", broken.columns)
    assert ids() == [1, 2, 7, 8]
    overwrite_table(load_table(spark, target, "admissions").where("admission_id > 1"), target, "admissions")
    assert ids() == [2, 7, 8]
    if kind == "jdbc":
        assert [r.table_name for r in stored_tables(spark, target).collect()] == ["admissions"]


def test_first_load_into_a_plain_folder_keeps_its_rows(spark, scratch):
    two_stays(spark, 1).write.parquet(f"{scratch}/admissions.parquet")
    append_table(two_stays(spark, 3), scratch, "admissions", ["admission_id", "patient_id"])
    assert load_table(spark, scratch, "admissions").count() == 4


def test_readers_keep_the_version_they_opened(spark, scratch):
    overwrite_table(two_stays(spark, 1), scratch, "admissions")
    opened = load_table(spark, scratch, "admissions")
    overwrite_table(two_stays(spark, 3), scratch, "admissions")
    assert {r.admission_id for r in opened.collect()} == {1, 2}


def test_of_two_concurrent_loads_one_is_refused(spark, scratch):
    one, two = (Load(spark, f"{scratch}/admissions.parquet") for _ in range(2))
    one.write(two_stays(spark, 1))
    two.write(two_stays(spark, 3))
    two.switch()
    with pytest.raises(ConcurrentLoad):
        one.switch()
    assert {r.admission_id for r in load_table(spark, scratch, "admissions").collect()} == {3, 4}


def test_reload_from_its_own_tables_and_after_a_failure(spark, scratch):
    names = ["hospitals", "departments", "patients", "admissions", "billing"]
    frames = {n: spark.createDataFrame([], SCHEMAS[n]) for n in names} | {"admissions": two_stays(spark, 1)}
    overwrite_table(spark.createDataFrame([], MEDICAL_CONDITIONS), scratch, "medical_conditions")
    reload_tables(spark, frames, scratch)
    own = {n: load_table(spark, scratch, n) for n in names}
    counts = {r.table_name: r.row_count for r in reload_tables(spark, own, scratch).collect()}
    assert counts["admissions"] == 2
    broken = {**own, "hospitals": odd_hospitals(spark).withColumn("total_beds", breaks_off("total_beds"))}
    with pytest.raises(Exception, match="broke off"):
        reload_tables(spark, broken, scratch)
    assert load_table(spark, scratch, "admissions").count() == 2


def test_replacing_tables_goes_on_after_a_failure(spark, scratch):
    overwrite_table(two_stays(spark, 1), scratch, "admissions")
    overwrite_table(odd_hospitals(spark), scratch, "hospitals")
    frames = {"admissions": two_stays(spark, 5).withColumn("icu_days", breaks_off("icu_days")),
              "hospitals": load_table(spark, scratch, "hospitals").where("hospital_id = 1")}
    got = {r.table_name: r for r in replace_tables(spark, frames, scratch).collect()}
    assert (got["admissions"].ok, got["admissions"].row_count) == (False, 2) and got["admissions"].error
    assert tuple(got["hospitals"]) == ("hospitals", True, 1, None)


def test_stored_tables_follow_the_database(spark, scratch):
    name = f"wards_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/db'")
    listed = lambda: {r.table_name: r.row_count for r in stored_tables(spark, name).collect()}
    assert listed() == {}
    two_stays(spark, 1).write.saveAsTable(f"{name}.Stays")
    two_stays(spark, 1).limit(0).write.saveAsTable(f"{name}.none_yet")
    spark.sql(f"CREATE VIEW {name}.seen AS SELECT * FROM {name}.stays")
    assert listed() == {"stays": 2, "none_yet": 0}
    spark.sql(f"DROP TABLE {name}.none_yet")
    assert listed() == {"stays": 2}


def test_part_files_may_have_different_column_orders(spark, scratch):
    src = odd_hospitals(spark)
    write_csv_extract(src.where("hospital_id = 1"), f"{scratch}/mixed/a")
    write_csv_extract(src.where("hospital_id = 2").select(*reversed(src.columns)), f"{scratch}/mixed/b")
    assert rows(read_csv_extract(spark, f"{scratch}/mixed/*", HOSPITALS)) == rows(src)


def test_unreadable_partner_rows_go_to_quarantine(spark, scratch):
    """Made-up partner files: reversed columns, bad values and a line cut short."""
    stays = admissions_frame(spark, [
        {"admission_id": i, "patient_id": 1, "admission_date": ts(i + 0.123456), "admission_type": text,
         "length_of_stay_days": i} for i, text in enumerate(['a "quoted", text', "", " two\nlines ", None, "x"])])
    texts = stays.select(*(F.col(c).cast("string").alias(c) for c in stays.columns))
    bad = texts.where("admission_id = 4").withColumn("length_of_stay_days", F.lit("unknown")) \
        .withColumn("admission_date", F.lit("2024-02-30"))
    write_csv_extract(texts.where("admission_id < 2"), f"{scratch}/in/a")
    write_csv_extract(texts.where("admission_id IN (2, 3)").select(*reversed(texts.columns)), f"{scratch}/in/b")
    write_csv_extract(bad, f"{scratch}/in/c")
    os.mkdir(f"{scratch}/in/d")
    with open(f"{scratch}/in/d/short.csv", "w") as file:
        file.write(",".join(stays.columns) + "\n7,1\n")
    got = import_partner_files(spark, f"{scratch}/in/*", scratch)
    assert rows(got.where("size(defects) = 0").drop("defects")) == rows(stays.where("admission_id < 4"))
    assert rows(load_table(spark, scratch, "admissions")) == rows(stays.where("admission_id < 4"))
    defects = {r.admission_id: r.defects for r in got.where("size(defects) > 0").collect()}
    assert defects == {4: ["admission_date", "length_of_stay_days"], None: stays.columns}
    kept = load_table(spark, scratch, "admissions_quarantine",
                      "admission_id string, length_of_stay_days string, defects array<string>").collect()
    assert {(r.admission_id, r.length_of_stay_days) for r in kept} == {("4", "unknown"), ("7", None)}
