-- The rebuilt admissions table: one row per stay, derived fields, labels from the dates.
WITH s AS (
    SELECT DISTINCT * FROM admissions
), best AS (
    SELECT q.admission_id,
           arg_max(c.admission_id, (c.discharge_date, -c.admission_id)) AS prior_id,
           max(c.discharge_date) AS prior_discharge
    FROM s q JOIN s c ON c.patient_id = q.patient_id AND c.admission_id <> q.admission_id
        AND c.discharge_date IS NOT NULL AND c.discharge_date < q.admission_date
    GROUP BY q.admission_id
), d AS (
    SELECT s.*, p.date_of_birth,
           CASE WHEN s.length_of_stay_days IS NOT NULL THEN greatest(1, s.length_of_stay_days) END AS los,
           (epoch_us(s.admission_date) - epoch_us(best.prior_discharge)) // 86400000000 AS gap, best.prior_id
    FROM s LEFT JOIN patients p ON p.patient_id = s.patient_id
    LEFT JOIN best ON best.admission_id = s.admission_id
)
SELECT admission_id, patient_id, hospital_id, department_id, admission_date, discharge_date, primary_diagnosis_id,
       los::INTEGER AS length_of_stay_days,
       floor((CAST(admission_date AS DATE) - date_of_birth) / 365)::INTEGER AS patient_age_at_admission,
       (CASE WHEN gap <= 90 THEN 1 ELSE 0 END)::INTEGER AS readmission_flag,
       (CASE WHEN gap <= 30 THEN 1 ELSE 0 END)::INTEGER AS readmission_within_30days,
       CASE WHEN gap <= 90 THEN prior_id END AS previous_admission_id,
       CASE WHEN mortality_flag = 1 THEN 'Expired' ELSE discharge_disposition END AS discharge_disposition,
       mortality_flag, icu_stay_flag,
       (CASE WHEN icu_stay_flag = 1 AND los > 1 THEN least(greatest(icu_days, 1), los // 2) ELSE 0 END)::INTEGER AS icu_days
FROM d
