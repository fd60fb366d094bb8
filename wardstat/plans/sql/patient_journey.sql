-- Readmission chains along stored previous-stay links, depth 1 to 10.
WITH RECURSIVE e AS (
    SELECT DISTINCT a.*, mc.condition_name
    FROM admissions a JOIN medical_conditions mc ON a.primary_diagnosis_id = mc.condition_id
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
