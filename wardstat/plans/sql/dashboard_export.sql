-- Data lines per dashboard extract: six base tables and three all-history aggregates.
WITH s AS (SELECT DISTINCT * FROM admissions)
SELECT 'hospitals' AS extract_name, COUNT(*)::BIGINT AS row_count, true AS ok FROM hospitals
UNION ALL SELECT 'departments', COUNT(*), true FROM departments
UNION ALL SELECT 'medical_conditions', COUNT(*), true FROM medical_conditions
UNION ALL SELECT 'patients', COUNT(*), true FROM patients
UNION ALL SELECT 'admissions', COUNT(*), true FROM admissions
UNION ALL SELECT 'billing', COUNT(*), true FROM billing
UNION ALL SELECT 'hospital_kpis', COUNT(*), true FROM hospitals
UNION ALL SELECT 'readmission_by_diagnosis', COUNT(*), true FROM (
    SELECT mc.condition_name, mc.category FROM s JOIN medical_conditions mc ON s.primary_diagnosis_id = mc.condition_id
    GROUP BY mc.condition_name, mc.category HAVING COUNT(*) >= 10)
UNION ALL SELECT 'monthly_revenue', COUNT(DISTINCT strftime(s.admission_date, '%Y-%m')), true
    FROM s JOIN billing b ON s.admission_id = b.admission_id
