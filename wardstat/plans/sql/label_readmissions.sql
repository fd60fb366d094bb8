-- Chronological readmission labels by brute force over same-patient pairs:
-- the latest other discharge strictly before the admission, ties to the lowest id.
WITH s AS (
    SELECT DISTINCT admission_id, patient_id, admission_date, discharge_date FROM admissions
), best AS (
    SELECT q.admission_id,
           arg_max(c.admission_id, (c.discharge_date, -c.admission_id)) AS prior_id,
           max(c.discharge_date) AS prior_discharge
    FROM s q JOIN s c ON c.patient_id = q.patient_id AND c.admission_id <> q.admission_id
        AND c.discharge_date IS NOT NULL AND c.discharge_date < q.admission_date
    GROUP BY q.admission_id
), g AS (
    SELECT s.admission_id, s.patient_id, best.prior_id,
           (epoch_us(s.admission_date) - epoch_us(best.prior_discharge)) // 86400000000 AS gap
    FROM s LEFT JOIN best ON best.admission_id = s.admission_id
)
SELECT admission_id, patient_id,
       (CASE WHEN gap <= 30 THEN 1 ELSE 0 END)::INTEGER AS readmission_within_30days,
       (CASE WHEN gap <= 90 THEN 1 ELSE 0 END)::INTEGER AS readmission_flag,
       CASE WHEN gap <= 90 THEN prior_id END AS previous_admission_id
FROM g
