-- Rows per table and the shares of distinct stays flagged as readmissions.
WITH s AS (
    SELECT DISTINCT admission_id, readmission_within_30days, readmission_flag FROM admissions
), f AS (
    SELECT COUNT(*)::HUGEINT AS n,
           SUM(CASE WHEN readmission_within_30days = 1 THEN 1 ELSE 0 END)::HUGEINT AS r30,
           SUM(CASE WHEN readmission_flag = 1 THEN 1 ELSE 0 END)::HUGEINT AS r90
    FROM s
)
SELECT 'patients_rows' AS metric, COUNT(*)::DOUBLE AS value FROM patients
UNION ALL SELECT 'hospitals_rows', COUNT(*)::DOUBLE FROM hospitals
UNION ALL SELECT 'departments_rows', COUNT(*)::DOUBLE FROM departments
UNION ALL SELECT 'admissions_rows', COUNT(*)::DOUBLE FROM admissions
UNION ALL SELECT 'billing_rows', COUNT(*)::DOUBLE FROM billing
UNION ALL SELECT 'readmission_30day_pct', ((2 * 100 * r30 * 100 + n) // (2 * n)) / 100.0 FROM f
UNION ALL SELECT 'readmission_90day_pct', ((2 * 100 * r90 * 100 + n) // (2 * n)) / 100.0 FROM f
