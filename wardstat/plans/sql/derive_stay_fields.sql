-- Derived stay fields for every distinct stay.
WITH s AS (
    SELECT DISTINCT * FROM admissions
), l AS (
    SELECT s.*, p.date_of_birth,
           CASE WHEN s.length_of_stay_days IS NOT NULL THEN greatest(1, s.length_of_stay_days)
                WHEN s.discharge_date IS NOT NULL THEN
                    greatest(1, (epoch_us(s.discharge_date) - epoch_us(s.admission_date)) // 86400000000)
           END AS los
    FROM s LEFT JOIN patients p ON p.patient_id = s.patient_id
)
SELECT admission_id, los::INTEGER AS length_of_stay_days,
       COALESCE(discharge_date, admission_date + to_days(los::INTEGER)) AS discharge_date,
       floor((CAST(admission_date AS DATE) - date_of_birth) / 365)::INTEGER AS patient_age_at_admission,
       (CASE WHEN icu_stay_flag = 1 AND los > 1 THEN least(greatest(icu_days, 1), los // 2) ELSE 0 END)::INTEGER AS icu_days,
       CASE WHEN mortality_flag = 1 THEN 'Expired' ELSE discharge_disposition END AS discharge_disposition
FROM l
