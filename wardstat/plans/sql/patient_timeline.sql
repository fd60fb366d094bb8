-- Events of known stays, numbered per patient by day, stay, kind, time and code.
WITH s AS (
    SELECT DISTINCT admission_id, patient_id, admission_date, discharge_date, primary_diagnosis_id,
           discharge_disposition FROM admissions
), e AS (
    SELECT admission_id, 1 AS k, 'admission' AS event_type, primary_diagnosis_id AS code, admission_date AS t FROM s
    UNION ALL SELECT admission_id, 2, 'procedure', procedure_id::VARCHAR, procedure_date::TIMESTAMP
    FROM (SELECT DISTINCT * FROM patient_procedures)
    UNION ALL SELECT admission_id, 3, 'medication', medication_id::VARCHAR, start_date::TIMESTAMP
    FROM (SELECT DISTINCT * FROM patient_medications)
    UNION ALL SELECT admission_id, 4, 'lab', test_code, collected_at FROM lab_results
    UNION ALL SELECT admission_id, 5, 'discharge', discharge_disposition, discharge_date FROM s
    WHERE discharge_date IS NOT NULL
    UNION ALL SELECT admission_id, 6, 'bill', payment_status, billing_date::TIMESTAMP FROM billing
)
SELECT s.patient_id,
       row_number() OVER (PARTITION BY s.patient_id ORDER BY t::DATE NULLS LAST, s.admission_date NULLS LAST,
                          e.admission_id, k, t NULLS LAST, code NULLS LAST) AS event_number,
       t AS event_time, event_type, e.admission_id, code
FROM e JOIN s USING (admission_id)
