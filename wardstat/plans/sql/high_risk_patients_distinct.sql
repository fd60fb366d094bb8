-- Patient risk profile over the trailing 24 months, each stay and bill counted once.
WITH s AS (
    SELECT DISTINCT * FROM admissions WHERE admission_date >= TIMESTAMP '${cutoff24} 00:00:00'
), st AS (
    SELECT s.patient_id,
           COUNT(*) AS total_admissions,
           SUM(CASE WHEN s.readmission_within_30days = 1 THEN 1 ELSE 0 END) AS num_readmissions,
           SUM(CASE WHEN s.icu_stay_flag = 1 THEN 1 ELSE 0 END) AS icu_admissions,
           MAX(s.admission_date) AS last_admission_date,
           SUM(s.length_of_stay_days)::HUGEINT AS ls,
           COUNT(s.length_of_stay_days)::HUGEINT AS ln
    FROM s GROUP BY s.patient_id
), costs AS (
    SELECT s.patient_id, SUM(b.total_charges) AS lifetime_costs
    FROM s JOIN billing b ON s.admission_id = b.admission_id GROUP BY s.patient_id
), hist AS (
    SELECT patient_id, COUNT(DISTINCT condition_id) AS num_chronic_conditions
    FROM patient_medical_history GROUP BY patient_id
), r AS (
    SELECT p.patient_id,
           COALESCE(p.first_name, '') || ' ' || COALESCE(p.last_name, '') AS patient_name,
           CASE WHEN p.date_of_birth IS NOT NULL THEN ((DATE '${as_of}' - p.date_of_birth) * 4) // 1461 END AS current_age,
           st.*, COALESCE(hist.num_chronic_conditions, 0) AS chronic, costs.lifetime_costs,
           CASE WHEN ln <> 0 THEN sign(ls) * ((2 * abs(ls) * 100 + ln) // (2 * ln)) / 100.0 END AS avg_los
    FROM st JOIN patients p ON p.patient_id = st.patient_id
    LEFT JOIN hist ON hist.patient_id = st.patient_id
    LEFT JOIN costs ON costs.patient_id = st.patient_id
)
SELECT patient_id, patient_name, current_age::INTEGER AS current_age,
       total_admissions::BIGINT AS total_admissions, num_readmissions::BIGINT AS num_readmissions,
       last_admission_date,
       ((epoch_us(TIMESTAMP '${as_of} 00:00:00') - epoch_us(last_admission_date)) // 86400000000)::INTEGER AS days_since_last_admission,
       avg_los, icu_admissions::BIGINT AS icu_admissions, chronic::BIGINT AS num_chronic_conditions,
       lifetime_costs::DOUBLE AS lifetime_costs,
       (least(4 * total_admissions, 20) + 15 * num_readmissions + 10 * icu_admissions + 5 * chronic
        + CASE WHEN current_age > 75 THEN 15 WHEN current_age > 65 THEN 10 ELSE 5 END
        + CASE WHEN avg_los > 10 THEN 15 WHEN avg_los > 5 THEN 10 ELSE 5 END)::BIGINT AS risk_score
FROM r
ORDER BY risk_score DESC, patient_id
