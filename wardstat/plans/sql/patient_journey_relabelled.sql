-- patient_journey over previous-stay links recomputed from the dates (90-day rule).
WITH RECURSIVE a0 AS (
    SELECT DISTINCT * FROM admissions
), best AS (
    SELECT q.admission_id,
           arg_max(c.admission_id, (c.discharge_date, -c.admission_id)) AS prior_id,
           max(c.discharge_date) AS prior_discharge
    FROM a0 q JOIN a0 c ON c.patient_id = q.patient_id AND c.admission_id <> q.admission_id
        AND c.discharge_date IS NOT NULL AND c.discharge_date < q.admission_date
    GROUP BY q.admission_id
), r AS (
    SELECT a0.* REPLACE (CASE WHEN (epoch_us(a0.admission_date) - epoch_us(best.prior_discharge)) // 86400000000 <= 90
                              THEN best.prior_id END AS previous_admission_id)
    FROM a0 LEFT JOIN best ON best.admission_id = a0.admission_id
), e AS (
    SELECT r.*, mc.condition_name FROM r JOIN medical_conditions mc ON r.primary_diagnosis_id = mc.condition_id
), walk AS (
    SELECT e.*, 1 AS depth, CAST(NULL AS BIGINT) AS parent_id, CAST(NULL AS TIMESTAMP) AS parent_discharge
    FROM e WHERE e.previous_admission_id IS NULL
    UNION ALL
    SELECT c.*, w.depth + 1, w.admission_id, w.discharge_date
    FROM walk w JOIN e c ON c.previous_admission_id = w.admission_id
    WHERE w.depth < 10
)
SELECT patient_id, admission_id, admission_date, discharge_date, primary_diagnosis_id, condition_name,
       length_of_stay_days, depth::INTEGER AS admission_number, parent_id AS previous_admission_id,
       (CAST(admission_date AS DATE) - CAST(parent_discharge AS DATE))::INTEGER AS days_since_last_admission
FROM walk
ORDER BY patient_id, admission_number, admission_id
