-- Per-stay feature rows, one per (stay, distinct charge value of its bills).
WITH s AS (
    SELECT DISTINCT * FROM admissions
), charges AS (
    SELECT DISTINCT admission_id, total_charges FROM billing
), procs AS (
    SELECT admission_id, COUNT(DISTINCT procedure_id) AS n FROM patient_procedures GROUP BY admission_id
), meds AS (
    SELECT admission_id, COUNT(DISTINCT medication_id) AS n FROM patient_medications GROUP BY admission_id
), labs AS (
    SELECT admission_id, COUNT(DISTINCT CASE WHEN abnormal_flag != 'Normal' THEN lab_result_id END) AS n
    FROM lab_results GROUP BY admission_id
)
SELECT s.admission_id, s.patient_id, s.readmission_within_30days, s.patient_age_at_admission,
       s.length_of_stay_days, s.icu_stay_flag, s.icu_days, mc.category AS diagnosis_category, c.total_charges,
       COALESCE(procs.n, 0)::BIGINT AS num_procedures, COALESCE(meds.n, 0)::BIGINT AS num_medications,
       COALESCE(labs.n, 0)::BIGINT AS abnormal_labs
FROM s JOIN medical_conditions mc ON s.primary_diagnosis_id = mc.condition_id
LEFT JOIN charges c ON c.admission_id = s.admission_id
LEFT JOIN procs ON procs.admission_id = s.admission_id
LEFT JOIN meds ON meds.admission_id = s.admission_id
LEFT JOIN labs ON labs.admission_id = s.admission_id
