"""Streaming jobs over the admissions, billing and lab result feeds.

Every job reads its feed as a file stream with the declared schema, drops
re-sent rows across batches with Spark's streaming deduplication (state is
kept per key in the checkpointed state store, so a copy arriving after a
restart is still recognised), and never drops a row for lateness: no
watermark discards data.  Each job runs all available files and stops
(``availableNow``); running it again resumes from its checkpoint.  The
returned DataFrame is the job's current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.dates import year_month
from wardstat.functions.rounding import money_mean, money_value
from wardstat.operators.readmissions import label_readmissions
from wardstat.sources.schemas import REQUIRED_COLUMNS
from wardstat.streaming.common import BatchLog, latest_by_key, read_table_stream, run_available

INGEST_COLUMNS = ["admission_id", "patient_id", "hospital_id", "department_id", "admission_date",
                  "discharge_date", "primary_diagnosis_id", "length_of_stay_days",
                  "readmission_within_30days", "mortality_flag", "created_date"]


def _conforms(name: str):
    cond = F.lit(True)
    for col in REQUIRED_COLUMNS[name]:
        cond = cond & F.col(col).isNotNull()
    return cond


def ingest_admissions(spark: SparkSession, source: str, sink: str, quarantine: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each newly seen stay to the admissions sink, once.

    Rows missing a required key column go to ``quarantine`` instead.  The
    file sink and the checkpoint make the append exactly-once across
    restarts.  Returns the sink's rows.
    """
    feed = read_table_stream(spark, source, "admissions", max_files_per_trigger)
    ok = _conforms("admissions")
    stays = feed.filter(ok).dropDuplicates(["admission_id"])
    run_available(stays.writeStream.format("parquet").option("path", sink), checkpoint, "ingest")
    run_available(feed.filter(~ok).writeStream.format("parquet").option("path", quarantine),
                  checkpoint, "ingest-quarantine")
    return spark.read.parquet(sink).select(*INGEST_COLUMNS)


def daily_admissions(spark: SparkSession, source: str, state: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct stays and distinct patients per admission day, kept current
    as stays arrive; a late stay updates its own day."""
    feed = read_table_stream(spark, source, "admissions", max_files_per_trigger)
    stays = feed.dropDuplicates(["admission_id"]).select(
        F.to_date("admission_date").alias("admission_day"), "patient_id")
    per_day = stays.groupBy("admission_day").agg(F.count(F.lit(1)).alias("admissions"))
    patients = stays.dropDuplicates(["admission_day", "patient_id"]) \
        .groupBy("admission_day").agg(F.count(F.lit(1)).alias("patients"))
    days_log, patients_log = BatchLog(f"{state}/days"), BatchLog(f"{state}/patients")
    run_available(per_day.writeStream.outputMode("update").foreachBatch(days_log.writer()),
                  checkpoint, "days")
    run_available(patients.writeStream.outputMode("update").foreachBatch(patients_log.writer()),
                  checkpoint, "patients")
    days = latest_by_key(days_log.read(spark), ["admission_day"])
    pats = latest_by_key(patients_log.read(spark), ["admission_day"])
    return days.join(pats, "admission_day").select(
        "admission_day", F.col("admissions").cast("long"), F.col("patients").cast("long"))


def hospital_census(spark: SparkSession, source: str, state: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Admitted, discharged, still-open stays and deaths per hospital."""
    feed = read_table_stream(spark, source, "admissions", max_files_per_trigger)
    census = feed.dropDuplicates(["admission_id"]).groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("admitted"),
        F.count("discharge_date").alias("discharged"),
        F.sum(F.when(F.col("mortality_flag") == 1, 1).otherwise(0)).alias("deaths"),
    )
    log = BatchLog(f"{state}/census")
    run_available(census.writeStream.outputMode("update").foreachBatch(log.writer()), checkpoint, "census")
    latest = latest_by_key(log.read(spark), ["hospital_id"])
    return latest.select(
        "hospital_id", F.col("admitted").cast("long"), F.col("discharged").cast("long"),
        (F.col("admitted") - F.col("discharged")).cast("long").alias("open_stays"),
        F.col("deaths").cast("long"))


def billing_status_totals(spark: SparkSession, source: str, state: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Bill counts and exact amounts per payment status as stored; a bill
    arriving twice counts once."""
    feed = read_table_stream(spark, source, "billing", max_files_per_trigger)
    money = "decimal(24,2)"
    totals = feed.dropDuplicates(["billing_id"]).groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("num_bills"),
        F.sum("total_charges").cast(money).alias("total_billed"),
        F.sum("insurance_covered").cast(money).alias("insurance_collected"),
        F.sum("patient_responsibility").cast(money).alias("patient_owed"),
    )
    log = BatchLog(f"{state}/status")
    run_available(totals.writeStream.outputMode("update").foreachBatch(log.writer()), checkpoint, "status")
    latest = latest_by_key(log.read(spark), ["payment_status"])
    return latest.select("payment_status", F.col("num_bills").cast("long"), "total_billed",
                         "insurance_collected", "patient_owed")


def abnormal_lab_counts(spark: SparkSession, source: str, state: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per stay, distinct abnormal lab results (flag present and not exactly
    'Normal') and how many of them are exactly 'Critical'."""
    feed = read_table_stream(spark, source, "lab_results", max_files_per_trigger)
    flag = F.col("abnormal_flag")
    counts = feed.dropDuplicates(["lab_result_id"]) \
        .filter(flag.isNotNull() & (flag != "Normal")) \
        .groupBy("admission_id").agg(
            F.count(F.lit(1)).alias("abnormal_labs"),
            F.sum(F.when(flag == "Critical", 1).otherwise(0)).alias("critical_labs"),
        )
    log = BatchLog(f"{state}/labs")
    run_available(counts.writeStream.outputMode("update").foreachBatch(log.writer()), checkpoint, "labs")
    latest = latest_by_key(log.read(spark), ["admission_id"])
    return latest.select("admission_id", F.col("abnormal_labs").cast("long"),
                         F.col("critical_labs").cast("long"))


def readmission_labels(spark: SparkSession, source: str, state: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Chronological readmission labels kept current as stays arrive.

    Each micro-batch appends its new stays to a stay log and relabels only
    the patients it touched, over their whole logged history, with the
    batch as-of operator; a stay whose label changed because an earlier
    stay arrived late gets a new row.  The result is the latest label per
    stay, which equals labelling the whole table at once.
    """
    feed = read_table_stream(spark, source, "admissions", max_files_per_trigger)
    stays = feed.dropDuplicates(["admission_id"]).select(
        "admission_id", "patient_id", "admission_date", "discharge_date")
    stay_log, label_log = BatchLog(f"{state}/stays"), BatchLog(f"{state}/labels")

    def relabel(batch: DataFrame, batch_id: int) -> None:
        stay_log.write(batch, batch_id)
        spark_ = batch.sparkSession
        history = stay_log.read(spark_).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        touched = stay_log.read_batch(spark_, batch_id).select("patient_id").distinct()
        affected = history.join(touched, "patient_id", "left_semi")
        label_log.write(label_readmissions(affected), batch_id)

    run_available(stays.writeStream.foreachBatch(relabel), checkpoint, "labels")
    return latest_by_key(label_log.read(spark), ["admission_id"]).select(
        "admission_id", "patient_id", "readmission_within_30days", "readmission_flag", "previous_admission_id")


def monthly_revenue(spark: SparkSession, source: str, state: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The network monthly revenue extract kept current while stays and
    bills arrive separately and in any order.

    Both feeds are deduplicated in their own state and logged per batch.
    A batch recomputes only the admission months it touched: months of its
    new stays and months of the stays its new bills belong to, from the
    logged stays and bills of those months.  Bills whose stay has not
    arrived yet wait in the log and count once it does.
    """
    stays = read_table_stream(spark, source, "admissions", max_files_per_trigger) \
        .dropDuplicates(["admission_id"]) \
        .select("admission_id", "admission_date", F.lit(None).cast("long").alias("billing_id"),
                F.lit(None).cast("decimal(14,2)").alias("total_charges"), F.lit("stay").alias("kind"))
    bills = read_table_stream(spark, source, "billing", max_files_per_trigger) \
        .dropDuplicates(["billing_id"]) \
        .select("admission_id", F.lit(None).cast("timestamp_ntz").alias("admission_date"), "billing_id",
                "total_charges", F.lit("bill").alias("kind"))
    events = stays.unionByName(bills)
    event_log, month_log = BatchLog(f"{state}/events"), BatchLog(f"{state}/months")

    def recompute(batch: DataFrame, batch_id: int) -> None:
        event_log.write(batch, batch_id)
        spark_ = batch.sparkSession
        logged = event_log.read(spark_).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        all_stays = logged.filter(F.col("kind") == "stay").select("admission_id", "admission_date") \
            .dropDuplicates(["admission_id"])
        all_bills = logged.filter(F.col("kind") == "bill").select("admission_id", "billing_id", "total_charges") \
            .dropDuplicates(["billing_id"])
        new_ids = event_log.read_batch(spark_, batch_id).select("admission_id").distinct()
        months = all_stays.join(new_ids, "admission_id", "left_semi") \
            .select(year_month(F.col("admission_date")).alias("year_month")).distinct()
        in_months = all_stays.withColumn("year_month", year_month(F.col("admission_date"))) \
            .join(months, "year_month", "left_semi")
        joined = in_months.join(all_bills, "admission_id")
        agg = joined.groupBy("year_month").agg(
            F.first(F.year("admission_date")).alias("year"),
            F.first(F.month("admission_date")).alias("month"),
            F.count_distinct("admission_id").alias("total_admissions"),
            F.sum("total_charges").alias("charges_sum"),
            F.count("total_charges").alias("charges_n"),
        )
        month_log.write(agg, batch_id)

    run_available(events.writeStream.foreachBatch(recompute), checkpoint, "revenue")
    latest = latest_by_key(month_log.read(spark), ["year_month"])
    return latest.select(
        "year_month", F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("total_admissions").cast("long"),
        money_value(F.col("charges_sum")).alias("total_revenue"),
        money_mean(F.col("charges_sum"), F.col("charges_n")).alias("avg_revenue_per_admission"),
    )
