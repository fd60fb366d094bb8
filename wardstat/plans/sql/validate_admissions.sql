-- Stays failing reference or date-order checks, with the failed check names in order.
WITH s AS (
    SELECT DISTINCT * FROM admissions
), c AS (
    SELECT s.admission_id,
           [CASE WHEN p.patient_id IS NULL THEN 'unknown_patient' END,
            CASE WHEN h.hospital_id IS NULL THEN 'unknown_hospital' END,
            CASE WHEN s.department_id IS NOT NULL AND d.department_id IS NULL THEN 'unknown_department' END,
            CASE WHEN d.department_id IS NOT NULL AND d.hospital_id IS DISTINCT FROM s.hospital_id
                 THEN 'department_of_other_hospital' END,
            CASE WHEN mc.condition_id IS NULL THEN 'unknown_diagnosis' END,
            CASE WHEN s.discharge_date < s.admission_date THEN 'discharge_before_admission' END] AS checks
    FROM s
    LEFT JOIN patients p ON p.patient_id = s.patient_id
    LEFT JOIN hospitals h ON h.hospital_id = s.hospital_id
    LEFT JOIN departments d ON d.department_id = s.department_id
    LEFT JOIN medical_conditions mc ON mc.condition_id = s.primary_diagnosis_id
)
SELECT admission_id, list_filter(checks, lambda x: x IS NOT NULL) AS reasons
FROM c WHERE len(list_filter(checks, lambda x: x IS NOT NULL)) > 0
