-- Per stay: the earliest other admission of the patient strictly after its discharge
-- (ties to the lowest id), the whole days until it and 30- and 90-day return flags.
WITH s AS (
    SELECT DISTINCT admission_id, patient_id, admission_date, discharge_date FROM admissions
), nxt AS (
    SELECT q.admission_id,
           arg_min(c.admission_id, (c.admission_date, c.admission_id)) AS next_id,
           min(c.admission_date) AS next_admission
    FROM s q JOIN s c ON c.patient_id = q.patient_id AND c.admission_id <> q.admission_id
        AND q.discharge_date IS NOT NULL AND c.admission_date > q.discharge_date
    GROUP BY q.admission_id
), g AS (
    SELECT s.admission_id, s.patient_id, s.discharge_date, nxt.next_id,
           ((epoch_us(nxt.next_admission) - epoch_us(s.discharge_date)) // 86400000000)::INTEGER AS gap
    FROM s LEFT JOIN nxt ON nxt.admission_id = s.admission_id
)
SELECT admission_id, patient_id, discharge_date, next_id AS next_admission_id, gap AS days_to_next_admission,
       (CASE WHEN gap <= 30 THEN 1 ELSE 0 END)::INTEGER AS readmitted_within_30days,
       (CASE WHEN gap <= 90 THEN 1 ELSE 0 END)::INTEGER AS readmitted_within_90days
FROM g
