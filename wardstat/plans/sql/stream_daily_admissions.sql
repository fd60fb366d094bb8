-- Distinct stays and patients per admission day once every stay has arrived.
SELECT CAST(admission_date AS DATE) AS admission_day, COUNT(DISTINCT admission_id)::BIGINT AS admissions,
       COUNT(DISTINCT patient_id)::BIGINT AS patients
FROM admissions GROUP BY 1
