"""The thirteen analytic views.

Each view is a function of DataFrames returning a lazy DataFrame.  The plans
share one shape: filter the stays at the scan, drop re-sent copies, attach
per-stay bill weights, aggregate on the narrowest key (hospital_id,
department_id, diagnosis id), and only then join the dimensions, so the
joins that remain are between a small aggregate and a dimension and the
big tables are shuffled once on admission_id.  Measures are exact ratios
rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat import DEFAULT_AS_OF
from wardstat.functions.dates import (
    as_date,
    ntz_literal,
    padded_month_name,
    padded_weekday_name,
    trunc_div,
    whole_days,
    year_month,
    months_before,
)
from wardstat.functions.rounding import money_mean, money_value, rounded_ratio, round2
from wardstat.functions.text import full_name
from wardstat.operators.hierarchy import chain_walk
from wardstat.operators.stays import (
    distinct_stays,
    in_trailing_window,
    resum,
    stay_measures,
    weighted,
    with_bills,
)

_W = "decimal(38,0)"


def _wide(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(_W)


def _occupancy(n: str, los_sum: str, los_n: str, beds: str) -> Column:
    """100 x stays x mean stay / (365 x beds); NULL for 0 or NULL beds."""
    num = _wide(n) * _wide(los_sum) * 100
    den = _wide(los_n) * _wide(beds) * 365
    return F.when(F.col(beds) > 0, rounded_ratio(num, den))


def _rate(part: str, whole: str) -> Column:
    return rounded_ratio(_wide(part) * 100, F.col(whole))


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


# --------------------------------------------------------------------------
# Hospitals and departments
# --------------------------------------------------------------------------

def hospital_kpis(hospitals: DataFrame, admissions: DataFrame, billing: DataFrame,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per hospital over the trailing 12 months: stays, patients, average
    stay, 30-day readmission and mortality rates, charges, revenue and bed
    occupancy.  Rates and means run over stay-bill rows (a stay with two
    bills counts twice); hospitals without a stay in the window are absent."""
    stays = distinct_stays(
        admissions,
        ["patient_id", "hospital_id", "length_of_stay_days", "readmission_within_30days",
         "mortality_flag"],
        in_trailing_window("admission_date", as_of, 12),
    )
    per_hospital = with_bills(stays, billing).groupBy("hospital_id").agg(
        *stay_measures(), F.count_distinct("patient_id").alias("unique_patients"))
    dims = hospitals.select("hospital_id", "hospital_name", "city", "state", "total_beds")
    return per_hospital.join(dims, "hospital_id").select(
        "hospital_id", "hospital_name", "city", "state",
        F.col("total_admissions").cast("long").alias("total_admissions"),
        F.col("unique_patients").cast("long").alias("unique_patients"),
        rounded_ratio(F.col("los_sum"), F.col("los_n")).alias("avg_length_of_stay"),
        _rate("r30_rows", "rows").alias("readmission_rate_30day"),
        _rate("mortality_rows", "rows").alias("mortality_rate"),
        money_mean(F.col("charges_sum"), F.col("charges_n")).alias("avg_charges_per_admission"),
        money_value(F.col("charges_sum")).alias("total_revenue"),
        "total_beds",
        _occupancy("total_admissions", "los_sum", "los_n", "total_beds").alias("bed_occupancy_rate"),
    )


def department_performance(departments: DataFrame, hospitals: DataFrame, admissions: DataFrame,
                           billing: DataFrame, as_of=DEFAULT_AS_OF, ordered: bool = True) -> DataFrame:
    """Per department over the trailing 12 months: stays, average stay,
    readmission rate, revenue per stay and bed utilisation.  The hospital is
    the department's own, whatever the stay's hospital_id says."""
    stays = distinct_stays(
        admissions,
        ["department_id", "length_of_stay_days", "readmission_within_30days", "mortality_flag"],
        in_trailing_window("admission_date", as_of, 12),
    ).filter(F.col("department_id").isNotNull())
    per_dept = with_bills(stays, billing).groupBy("department_id").agg(*stay_measures())
    depts = departments.select("department_id", F.col("hospital_id").alias("dept_hospital_id"),
                               "department_name", "total_beds")
    hosp = hospitals.select(F.col("hospital_id").alias("dept_hospital_id"), "hospital_name")
    out = per_dept.join(depts, "department_id").join(hosp, "dept_hospital_id").select(
        "department_id", "department_name", "hospital_name",
        F.col("total_admissions").cast("long").alias("total_admissions"),
        rounded_ratio(F.col("los_sum"), F.col("los_n")).alias("avg_los"),
        _rate("r30_rows", "rows").alias("readmission_rate"),
        money_mean(F.col("charges_sum"), F.col("charges_n")).alias("avg_revenue_per_admission"),
        _occupancy("total_admissions", "los_sum", "los_n", "total_beds").alias("utilization_rate"),
    )
    return out.orderBy(_desc("total_admissions"), _asc("department_id")) if ordered else out


def capacity_metrics(hospitals: DataFrame, departments: DataFrame, admissions: DataFrame,
                     as_of=DEFAULT_AS_OF, ordered: bool = True) -> DataFrame:
    """Per department over the trailing 12 months: bed occupancy, turnover,
    average free beds and the further stays its beds could take.  Nothing is
    clamped; ratios over zero beds are NULL."""
    stays = distinct_stays(admissions, ["department_id", "length_of_stay_days"],
                           in_trailing_window("admission_date", as_of, 12))
    los = F.col("length_of_stay_days")
    per_dept = stays.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(los.cast("long")).alias("used"),
        F.count(los).alias("los_n"),
    )
    depts = departments.select("department_id", "hospital_id", "department_name", "total_beds")
    hosp = hospitals.select("hospital_id", "hospital_name")
    beds = F.col("total_beds")
    cap_minus_used = _wide(beds) * 365 - _wide("used")
    out = per_dept.join(depts, "department_id").join(hosp, "hospital_id").select(
        "hospital_name", "department_name", "total_beds",
        F.col("n").cast("long").alias("total_admissions_ytd"),
        rounded_ratio(F.col("used"), F.col("los_n")).alias("avg_los"),
        F.when(beds != 0, rounded_ratio(_wide("used") * 100, _wide(beds) * 365)).alias("occupancy_rate"),
        F.when(beds != 0, rounded_ratio(F.col("n"), beds)).alias("bed_turnover_ratio"),
        F.when(beds != 0, rounded_ratio(cap_minus_used, F.lit(365), 1)).alias("avg_available_beds"),
        F.when(F.col("used") != 0,
               rounded_ratio(cap_minus_used * _wide("los_n"), F.col("used"), 0))
        .alias("potential_additional_admissions"),
        "department_id",
    )
    if ordered:
        out = out.orderBy(_desc("occupancy_rate"), _asc("department_id"))
    return out.drop("department_id")


def icu_metrics(admissions: DataFrame, hospitals: DataFrame, departments: DataFrame,
                billing: DataFrame, as_of=DEFAULT_AS_OF, ordered: bool = True) -> DataFrame:
    """ICU stays of the trailing 12 months per hospital and department name:
    volume, ICU days, mortality, readmission and cost.  Equal names merge."""
    stays = distinct_stays(
        admissions,
        ["hospital_id", "department_id", "icu_days", "icu_stay_flag", "mortality_flag",
         "readmission_within_30days"],
        in_trailing_window("admission_date", as_of, 12) & (F.col("icu_stay_flag") == 1),
    )
    w = F.col("rows")
    per_unit = with_bills(stays, billing).groupBy("hospital_id", "department_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(w).alias("rows"),
        F.sum(F.col("icu_days").cast("long") * w).alias("icu_sum"),
        weighted(F.col("icu_days").isNotNull(), w).alias("icu_n"),
        weighted(F.col("mortality_flag") == 1, w).alias("mortality_rows"),
        weighted(F.col("readmission_within_30days") == 1, w).alias("r30_rows"),
        F.sum("charges_sum").alias("charges_sum"),
        F.sum("charges_n").alias("charges_n"),
    )
    hosp = hospitals.select("hospital_id", "hospital_name")
    depts = departments.select("department_id", "department_name")
    measures = ["n", "rows", "icu_sum", "icu_n", "mortality_rows", "r30_rows", "charges_sum", "charges_n"]
    by_name = per_unit.join(hosp, "hospital_id").join(depts, "department_id") \
        .groupBy("hospital_name", "department_name").agg(*resum(measures))
    out = by_name.select(
        "hospital_name", "department_name",
        F.col("n").cast("long").alias("total_icu_admissions"),
        rounded_ratio(F.col("icu_sum"), F.col("icu_n")).alias("avg_icu_days"),
        _rate("mortality_rows", "rows").alias("icu_mortality_rate"),
        _rate("r30_rows", "rows").alias("icu_readmission_rate"),
        money_mean(F.col("charges_sum"), F.col("charges_n")).alias("avg_cost_per_icu_stay"),
    )
    if ordered:
        out = out.orderBy(_desc("total_icu_admissions"), _asc("hospital_name"), _asc("department_name"))
    return out


# --------------------------------------------------------------------------
# Diagnoses
# --------------------------------------------------------------------------

def _by_condition(per_dx: DataFrame, medical_conditions: DataFrame, keys: list[str],
                  measures: list[str]) -> DataFrame:
    """Join per-diagnosis aggregates to the exact condition id and re-group
    by condition attributes.  The condition table is a dozen rows."""
    mc = medical_conditions.select("condition_id", "condition_name", "category")
    return per_dx.join(mc, per_dx["primary_diagnosis_id"] == mc["condition_id"]) \
        .groupBy(*keys).agg(*resum(measures))


def readmission_by_diagnosis(admissions: DataFrame, medical_conditions: DataFrame,
                             billing: DataFrame, as_of=DEFAULT_AS_OF, min_cases: int = 10,
                             ordered: bool = True) -> DataFrame:
    """Per diagnosis over the trailing 12 months: stays, 30-day readmissions,
    rate, average stay and cost, for diagnoses with at least ``min_cases``
    stay-bill rows.  The flag belongs to the return stay."""
    stays = distinct_stays(
        admissions, ["primary_diagnosis_id", "length_of_stay_days", "readmission_within_30days",
                     "mortality_flag"],
        in_trailing_window("admission_date", as_of, 12))
    per_dx = with_bills(stays, billing).groupBy("primary_diagnosis_id").agg(*stay_measures())
    measures = ["total_admissions", "rows", "los_sum", "los_n", "r30_rows", "charges_sum", "charges_n"]
    g = _by_condition(per_dx, medical_conditions, ["condition_name", "category"], measures) \
        .filter(F.col("rows") >= min_cases)
    out = g.select(
        "condition_name", "category",
        F.col("total_admissions").cast("long").alias("total_admissions"),
        F.col("r30_rows").cast("long").alias("readmissions_30day"),
        _rate("r30_rows", "rows").alias("readmission_rate"),
        rounded_ratio(F.col("los_sum"), F.col("los_n")).alias("avg_los"),
        money_mean(F.col("charges_sum"), F.col("charges_n")).alias("avg_cost"),
    )
    if ordered:
        out = out.orderBy(_desc("readmission_rate"), _asc("condition_name"), _asc("category"))
    return out


def los_fences(admissions: DataFrame, medical_conditions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per condition_name over the trailing 12 months: counts, exact moments
    and continuous quartiles of the stay length.

    Stays are first counted per (diagnosis, length): stay lengths are whole
    days, so this table is small whatever the volume, and the quartiles are
    computed from it with frequencies instead of from every stay.
    """
    stays = distinct_stays(admissions, ["primary_diagnosis_id", "length_of_stay_days"],
                           in_trailing_window("admission_date", as_of, 12))
    freq = stays.groupBy("primary_diagnosis_id", "length_of_stay_days").agg(F.count(F.lit(1)).alias("cnt"))
    mc = medical_conditions.select("condition_id", "condition_name")
    los = F.col("length_of_stay_days")
    known = los.isNotNull()
    g = freq.join(mc, freq["primary_diagnosis_id"] == mc["condition_id"]).groupBy("condition_name").agg(
        F.sum("cnt").alias("total_cases"),
        F.sum(F.when(known, F.col("cnt"))).alias("n"),
        F.sum(_wide(los) * _wide("cnt")).alias("s1"),
        F.sum(_wide(los) * _wide(los) * _wide("cnt")).alias("s2"),
        F.percentile(F.when(known, los), [0.25, 0.5, 0.75], F.col("cnt")).alias("q"),
    )
    return g


def los_analysis(admissions: DataFrame, medical_conditions: DataFrame, as_of=DEFAULT_AS_OF,
                 ordered: bool = True) -> DataFrame:
    """Stay-length distribution per diagnosis over the trailing 12 months:
    mean, sample deviation (0 for one value), quartiles and interquartile
    fences from unrounded quartiles.  No stay is flagged here."""
    g = los_fences(admissions, medical_conditions, as_of)
    n = _wide("n")
    var_num = (n * _wide("s2") - _wide("s1") * _wide("s1")).cast("double")
    std = F.when(F.col("n") == 1, F.lit(0.0)).when(
        F.col("n") > 1, F.sqrt(var_num / (n * (n - 1)).cast("double")))
    q1, q2, q3 = (F.col("q")[i] for i in range(3))
    iqr = q3 - q1
    out = g.select(
        "condition_name",
        F.col("total_cases").cast("long").alias("total_cases"),
        rounded_ratio(F.col("s1"), F.col("n")).alias("avg_los"),
        round2(std).alias("std_dev"),
        round2(q2).alias("median_los"),
        round2(q1).alias("q1_los"),
        round2(q3).alias("q3_los"),
        round2(q3 + F.lit(1.5) * iqr).alias("upper_outlier_threshold"),
        round2(q1 - F.lit(1.5) * iqr).alias("lower_outlier_threshold"),
    )
    if ordered:
        out = out.orderBy(_desc("total_cases"), _asc("condition_name"))
    return out


def seasonal_patterns(admissions: DataFrame, medical_conditions: DataFrame, as_of=DEFAULT_AS_OF,
                      ordered: bool = True) -> DataFrame:
    """Admission mix by calendar month, weekday and diagnosis category over
    the trailing 24 months (years pooled), with each cell's share of its
    month number."""
    stays = distinct_stays(admissions, ["primary_diagnosis_id", "admission_date", "length_of_stay_days"],
                           in_trailing_window("admission_date", as_of, 24))
    adm = F.col("admission_date")
    los = F.col("length_of_stay_days")
    keyed = stays.select(
        "primary_diagnosis_id",
        F.month(adm).alias("month_num"),
        padded_month_name(adm).alias("month_name"),
        padded_weekday_name(adm).alias("day_of_week"),
        los,
    )
    per_dx = keyed.groupBy("primary_diagnosis_id", "month_num", "month_name", "day_of_week").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(los.cast("long")).alias("los_sum"),
        F.count(los).alias("los_n"),
    )
    mc = medical_conditions.select("condition_id", F.col("category").alias("diagnosis_category"))
    cells = per_dx.join(mc, per_dx["primary_diagnosis_id"] == mc["condition_id"]) \
        .groupBy("month_num", "month_name", "day_of_week", "diagnosis_category") \
        .agg(*resum(["cnt", "los_sum", "los_n"]))
    month_total = F.sum("cnt").over(Window.partitionBy("month_num"))
    out = cells.select(
        F.col("month_num").cast("int").alias("month_num"),
        "month_name", "day_of_week", "diagnosis_category",
        F.col("cnt").cast("long").alias("admission_count"),
        rounded_ratio(F.col("los_sum"), F.col("los_n")).alias("avg_los"),
        rounded_ratio(_wide("cnt") * 100, month_total).alias("pct_of_month_admissions"),
    )
    if ordered:
        out = out.orderBy(_asc("month_num"), _desc("admission_count"), _asc("day_of_week"),
                          _asc("diagnosis_category"))
    return out


# --------------------------------------------------------------------------
# Stays, revenue and payments over time
# --------------------------------------------------------------------------

def monthly_revenue(admissions: DataFrame, departments: DataFrame, hospitals: DataFrame,
                    billing: DataFrame, as_of=DEFAULT_AS_OF, ordered: bool = True) -> DataFrame:
    """Billed revenue per department and admission month over the trailing
    24 months, with insurer and patient shares and growth over the
    department's previous month present (months are not filled).  The
    hospital is the stay's own; unbilled stays are left out."""
    stays = distinct_stays(admissions, ["admission_date", "department_id", "hospital_id"],
                           in_trailing_window("admission_date", as_of, 24))
    billed = with_bills(stays, billing, required=True)
    adm = F.col("admission_date")
    per_unit = billed.groupBy(
        year_month(adm).alias("year_month"), F.year(adm).alias("year"), F.month(adm).alias("month"),
        "department_id", "hospital_id",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("charges_sum").alias("charges_sum"),
        F.sum("charges_n").alias("charges_n"),
        F.sum("insurance_sum").alias("insurance_sum"),
        F.sum("patient_sum").alias("patient_sum"),
    )
    depts = departments.select("department_id", "department_name")
    hosp = hospitals.select("hospital_id", "hospital_name")
    measures = ["n", "charges_sum", "charges_n", "insurance_sum", "patient_sum"]
    g = per_unit.join(depts, "department_id").join(hosp, "hospital_id") \
        .groupBy("year_month", "year", "month", "department_id", "department_name", "hospital_name") \
        .agg(*resum(measures))
    prev = F.lag("charges_sum").over(Window.partitionBy("department_id").orderBy("year_month", "hospital_name"))
    growth = F.when(prev != 0, rounded_ratio((F.col("charges_sum") - prev) * 10000, prev * 100))
    out = g.select(
        "year_month",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "department_name", "hospital_name",
        F.col("n").cast("long").alias("total_admissions"),
        money_value(F.col("charges_sum")).alias("total_revenue"),
        money_value(F.col("insurance_sum")).alias("insurance_revenue"),
        money_value(F.col("patient_sum")).alias("patient_revenue"),
        money_mean(F.col("charges_sum"), F.col("charges_n")).alias("avg_revenue_per_admission"),
        growth.alias("revenue_growth_pct"),
        "department_id",
    )
    if ordered:
        out = out.orderBy(_desc("year_month"), _desc("total_revenue"), _asc("department_id"),
                          _asc("hospital_name"))
    return out.drop("department_id")


def payment_metrics(billing: DataFrame, admissions: DataFrame, hospitals: DataFrame,
                    as_of=DEFAULT_AS_OF, ordered: bool = True) -> DataFrame:
    """Billed, collected and outstanding amounts per hospital name and exact
    payment status for bills dated in the trailing 12 months."""
    cutoff = months_before(as_of, 12)
    bills = billing.filter(F.col("billing_date") >= F.lit(cutoff)).select(
        "admission_id", "total_charges", "insurance_covered", "patient_responsibility",
        "payment_status", "billing_date", "payment_date")
    stays = distinct_stays(admissions, ["hospital_id"])
    status = F.col("payment_status")
    share = F.col("patient_responsibility")
    days = F.datediff("payment_date", "billing_date")
    per_hospital = bills.join(stays, "admission_id").groupBy("hospital_id", "payment_status").agg(
        F.count(F.lit(1)).alias("num_bills"),
        F.sum("total_charges").alias("total_billed"),
        F.sum("insurance_covered").alias("insurance_collected"),
        F.sum(share).alias("patient_owed"),
        F.sum(F.when(status == "Paid", share).otherwise(F.lit(0))).alias("patient_collected"),
        F.sum(F.when(status.isin("Partial", "Pending", "Outstanding"), share).otherwise(F.lit(0)))
        .alias("outstanding_amount"),
        F.sum(days.cast("long")).alias("days_sum"),
        F.count(days).alias("days_n"),
    )
    hosp = hospitals.select("hospital_id", "hospital_name")
    measures = ["num_bills", "total_billed", "insurance_collected", "patient_owed",
                "patient_collected", "outstanding_amount", "days_sum", "days_n"]
    g = per_hospital.join(hosp, "hospital_id").groupBy("hospital_name", "payment_status") \
        .agg(*resum(measures))
    out = g.select(
        "hospital_name", "payment_status",
        F.col("num_bills").cast("long").alias("num_bills"),
        *[money_value(F.col(c)).alias(c) for c in
          ["total_billed", "insurance_collected", "patient_owed", "patient_collected", "outstanding_amount"]],
        rounded_ratio(F.col("days_sum"), F.col("days_n"), 1).alias("avg_days_to_payment"),
    )
    if ordered:
        out = out.orderBy(_asc("hospital_name"), _desc("outstanding_amount"), _asc("payment_status"))
    return out


def daily_admission_trends(admissions: DataFrame, as_of=DEFAULT_AS_OF, ordered: bool = True) -> DataFrame:
    """Daily admission counts over the trailing 24 months with 7- and 30-row
    moving averages and the count 365 rows earlier.  Frames count present
    days, not calendar days; the series has one row per day, so the
    unpartitioned window runs over a few hundred rows a year."""
    stays = distinct_stays(admissions, ["admission_date"],
                           in_trailing_window("admission_date", as_of, 24))
    daily = stays.groupBy(F.to_date("admission_date").alias("admission_date")) \
        .agg(F.count(F.lit(1)).alias("daily_admissions"))
    order = Window.orderBy("admission_date")
    w7 = order.rowsBetween(-6, 0)
    w30 = order.rowsBetween(-29, 0)
    prior = F.lag("daily_admissions", 365).over(order)
    c = F.col("daily_admissions")
    out = daily.select(
        "admission_date",
        c.cast("long").alias("daily_admissions"),
        rounded_ratio(F.sum(c).over(w7), F.count(c).over(w7)).alias("ma_7day"),
        rounded_ratio(F.sum(c).over(w30), F.count(c).over(w30)).alias("ma_30day"),
        prior.cast("long").alias("admissions_prior_year"),
        F.when(prior != 0, rounded_ratio((c - prior) * 100, prior)).alias("yoy_growth_pct"),
    )
    return out.orderBy(_desc("admission_date")) if ordered else out


# --------------------------------------------------------------------------
# Features, risk factors and patients
# --------------------------------------------------------------------------

def charge_variants(billing: DataFrame) -> DataFrame:
    """Per admission_id: the number of distinct total_charges values among its
    bills (NULL counting as one value), and the sum and count of the
    distinct non-NULL values."""
    values = billing.select("admission_id", "total_charges").distinct()
    return values.groupBy("admission_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("total_charges").alias("dcharges_sum"),
        F.count("total_charges").alias("dcharges_n"),
    )


def distinct_child_counts(children: DataFrame, value: str, alias: str,
                          condition: Column | None = None) -> DataFrame:
    """Per admission_id, the number of distinct non-NULL ``value`` (where
    ``condition`` holds); repeated child rows count once."""
    df = children if condition is None else children.filter(condition)
    return df.groupBy("admission_id").agg(F.count_distinct(value).alias(alias))


def age_group(age: Column) -> Column:
    """Age bands of the risk-factor view; minors fall in the first band and
    an unknown age in the last."""
    return F.when(age < 40, "18-39").when(age < 60, "40-59").when(age < 75, "60-74").otherwise("75+")


def readmission_risk_factors(admissions: DataFrame, medical_conditions: DataFrame, billing: DataFrame,
                             patient_procedures: DataFrame, ordered: bool = True) -> DataFrame:
    """Readmission rate, stay, procedures and charges by age band, diagnosis
    category and ICU use over all history.  A stay counts once per distinct
    charge value among its bills."""
    stays = distinct_stays(admissions, ["primary_diagnosis_id", "patient_age_at_admission",
                                        "icu_stay_flag", "readmission_within_30days",
                                        "length_of_stay_days"])
    mc = medical_conditions.select("condition_id", F.col("category").alias("diagnosis_category"))
    procs = distinct_child_counts(patient_procedures, "procedure_id", "num_procedures")
    feats = stays.join(mc, stays["primary_diagnosis_id"] == mc["condition_id"]) \
        .join(charge_variants(billing), "admission_id", "left") \
        .join(procs, "admission_id", "left")
    k = F.coalesce(F.col("variants"), F.lit(1)).cast("long")
    los = F.col("length_of_stay_days")
    g = feats.groupBy(
        age_group(F.col("patient_age_at_admission")).alias("age_group"),
        "diagnosis_category",
        F.when(F.col("icu_stay_flag") == 1, "Yes").otherwise("No").alias("icu_stay"),
    ).agg(
        F.sum(k).alias("total"),
        F.sum(F.col("readmission_within_30days").cast("long") * k).alias("readm"),
        F.sum(los.cast("long") * k).alias("los_sum"),
        F.sum(F.when(los.isNotNull(), k).otherwise(F.lit(0))).alias("los_n"),
        F.sum(F.coalesce(F.col("num_procedures"), F.lit(0)) * k).alias("proc_sum"),
        F.sum("dcharges_sum").alias("charges_sum"),
        F.sum("dcharges_n").alias("charges_n"),
    )
    out = g.select(
        "age_group", "diagnosis_category", "icu_stay",
        F.col("total").cast("long").alias("total_admissions"),
        F.col("readm").cast("long").alias("readmissions"),
        rounded_ratio(_wide("readm") * 100, F.col("total")).alias("readmission_rate"),
        rounded_ratio(F.col("los_sum"), F.col("los_n")).alias("avg_los"),
        rounded_ratio(F.col("proc_sum"), F.col("total")).alias("avg_procedures"),
        money_mean(F.col("charges_sum"), F.col("charges_n")).alias("avg_charges"),
    )
    if ordered:
        out = out.orderBy(_desc("readmission_rate"), _asc("age_group"), _asc("diagnosis_category"),
                          _asc("icu_stay"))
    return out


def high_risk_patients(patients: DataFrame, admissions: DataFrame, patient_medical_history: DataFrame,
                       billing: DataFrame, as_of=DEFAULT_AS_OF, fan_out: bool = True,
                       ordered: bool = True) -> DataFrame:
    """Per patient with a stay in the trailing 24 months: utilisation profile
    and an additive, uncapped risk score.

    With ``fan_out`` the counts and costs are taken over stay x history row x
    bill, the joined rows of the view's definition, so a patient with three
    history rows has every readmission, ICU stay and cost counted three times.  The
    fan-out is applied as a multiplier on per-patient aggregates; no rows are
    multiplied.  Without it each stay and bill counts once.
    """
    stays = distinct_stays(admissions, ["patient_id", "admission_date", "readmission_within_30days",
                                        "icu_stay_flag", "length_of_stay_days"],
                           in_trailing_window("admission_date", as_of, 24))
    sb = with_bills(stays, billing)
    b = F.col("rows") if fan_out else F.lit(1).cast("long")
    los = F.col("length_of_stay_days")
    per_patient = sb.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_admissions"),
        weighted(F.col("readmission_within_30days") == 1, b).alias("readm"),
        weighted(F.col("icu_stay_flag") == 1, b).alias("icu"),
        F.sum(los.cast("long") * b).alias("los_sum"),
        weighted(los.isNotNull(), b).alias("los_n"),
        F.sum("charges_sum").alias("charges_sum"),
        F.max("admission_date").alias("last_admission_date"),
    )
    history = patient_medical_history.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count_distinct("condition_id").alias("num_chronic_conditions"),
    )
    people = patients.select("patient_id", "first_name", "last_name", "date_of_birth")
    joined = per_patient.join(people, "patient_id").join(history, "patient_id", "left")
    h = F.coalesce(F.col("history_rows"), F.lit(1)).cast("long") if fan_out else F.lit(1).cast("long")
    age_days = F.datediff(F.lit(as_date(as_of)), F.col("date_of_birth"))
    current_age = trunc_div(age_days.cast("long") * 4, 1461).cast("int")
    avg_los = rounded_ratio(F.col("los_sum"), F.col("los_n"))
    chronic = F.coalesce(F.col("num_chronic_conditions"), F.lit(0)).cast("long")
    prof = joined.select(
        "patient_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("patient_name"),
        current_age.alias("current_age"),
        F.col("total_admissions").cast("long").alias("total_admissions"),
        (F.col("readm") * h).cast("long").alias("num_readmissions"),
        "last_admission_date",
        whole_days(F.col("last_admission_date"), ntz_literal(as_of)).alias("days_since_last_admission"),
        avg_los.alias("avg_los"),
        (F.col("icu") * h).cast("long").alias("icu_admissions"),
        chronic.alias("num_chronic_conditions"),
        money_value(F.col("charges_sum") * h).alias("lifetime_costs"),
    )
    age = F.col("current_age")
    stay = F.col("avg_los")
    score = (
        F.least(F.col("total_admissions") * 4, F.lit(20))
        + F.col("num_readmissions") * 15
        + F.col("icu_admissions") * 10
        + F.col("num_chronic_conditions") * 5
        + F.when(age > 75, 15).when(age > 65, 10).otherwise(5)
        + F.when(stay > 10, 15).when(stay > 5, 10).otherwise(5)
    )
    out = prof.withColumn("risk_score", score.cast("long"))
    if ordered:
        out = out.orderBy(_desc("risk_score"), _asc("patient_id"))
    return out


# --------------------------------------------------------------------------
# Readmission chains
# --------------------------------------------------------------------------

JOURNEY_COLUMNS = ["patient_id", "admission_id", "admission_date", "discharge_date",
                   "primary_diagnosis_id", "condition_name", "length_of_stay_days",
                   "admission_number", "previous_admission_id", "days_since_last_admission"]


def journey_from_links(stays: DataFrame, medical_conditions: DataFrame, parent_col: str,
                       max_depth: int = 10, ordered: bool = True) -> DataFrame:
    """Walk ``parent_col`` links among stays with a known diagnosis.

    ``stays`` has one row per admission_id.  Roots have a NULL parent; a stay
    whose parent is missing or has no known diagnosis is dropped with its
    descendants; siblings share a depth.
    """
    mc = medical_conditions.select("condition_id", "condition_name")
    eligible = stays.join(mc, stays["primary_diagnosis_id"] == mc["condition_id"]).drop("condition_id")
    walk = chain_walk(eligible.select("admission_id", parent_col), parent_col, max_depth)
    parents = eligible.select(F.col("admission_id").alias("parent_id"),
                              F.col("discharge_date").alias("parent_discharge"))
    reached = eligible.join(walk, "admission_id") \
        .join(parents, F.col(parent_col) == F.col("parent_id"), "left")
    out = reached.select(
        "patient_id", "admission_id", "admission_date", "discharge_date", "primary_diagnosis_id",
        "condition_name", "length_of_stay_days",
        F.col("depth").cast("int").alias("admission_number"),
        F.when(F.col("depth") > 1, F.col(parent_col)).cast("long").alias("previous_admission_id"),
        F.when(F.col("depth") > 1,
               F.datediff(F.to_date("admission_date"), F.to_date("parent_discharge")))
        .cast("int").alias("days_since_last_admission"),
    )
    if ordered:
        out = out.orderBy(_asc("patient_id"), _asc("admission_number"), _asc("admission_id"))
    return out


def patient_journey(admissions: DataFrame, medical_conditions: DataFrame, max_depth: int = 10,
                    ordered: bool = True) -> DataFrame:
    """Readmission chains along the stored previous_admission_id links, from
    first stays down to depth ``max_depth``, with each reached stay's depth
    and its gap in days from the parent's discharge.  All history."""
    stays = distinct_stays(admissions, ["patient_id", "admission_date", "discharge_date",
                                        "primary_diagnosis_id", "length_of_stay_days",
                                        "previous_admission_id"])
    return journey_from_links(stays, medical_conditions, "previous_admission_id", max_depth, ordered)
