-- All-history readmission extract per diagnosis with at least 10 stays.
WITH s AS (
    SELECT DISTINCT * FROM admissions
), g AS (
    SELECT mc.condition_name, mc.category,
           COUNT(DISTINCT s.admission_id)::HUGEINT AS n,
           SUM(CASE WHEN s.readmission_within_30days = 1 THEN 1 ELSE 0 END)::HUGEINT AS r30,
           SUM(s.length_of_stay_days)::HUGEINT AS ls, COUNT(s.length_of_stay_days)::HUGEINT AS ln
    FROM s JOIN medical_conditions mc ON s.primary_diagnosis_id = mc.condition_id
    GROUP BY mc.condition_name, mc.category
    HAVING COUNT(*) >= 10
)
SELECT condition_name, category, n::BIGINT AS total_admissions, r30::BIGINT AS readmissions_30day,
       ((2 * 100 * r30 * 100 + n) // (2 * n)) / 100.0 AS readmission_rate,
       CASE WHEN ln <> 0 THEN sign(ls) * ((2 * abs(ls) * 100 + ln) // (2 * ln)) / 100.0 END AS avg_los
FROM g
ORDER BY readmission_rate DESC, condition_name
