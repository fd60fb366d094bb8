-- Stay and revenue totals of the three dashboard extracts.
WITH s AS (
    SELECT DISTINCT * FROM admissions
), k AS (
    SELECT COUNT(DISTINCT s.admission_id) AS n FROM s JOIN hospitals h ON h.hospital_id = s.hospital_id
), dx AS (
    SELECT SUM(n) AS n FROM (
        SELECT COUNT(DISTINCT s.admission_id) AS n
        FROM s JOIN medical_conditions mc ON s.primary_diagnosis_id = mc.condition_id
        GROUP BY mc.condition_name, mc.category HAVING COUNT(*) >= 10)
), rev AS (
    SELECT COUNT(DISTINCT s.admission_id) AS n, SUM(b.total_charges) AS r
    FROM s JOIN billing b ON s.admission_id = b.admission_id
)
SELECT 'hospital_kpis' AS extract_name, n::BIGINT AS total_admissions, CAST(NULL AS DOUBLE) AS total_revenue FROM k
UNION ALL SELECT 'readmission_by_diagnosis', n::BIGINT, CAST(NULL AS DOUBLE) FROM dx
UNION ALL SELECT 'monthly_revenue', n::BIGINT, r::DOUBLE FROM rev
