-- Per diagnosis over the trailing 12 months, groups with at least 10 stay x bill rows.
WITH s AS (
    SELECT DISTINCT * FROM admissions WHERE admission_date >= TIMESTAMP '${cutoff12} 00:00:00'
), g AS (
    SELECT mc.condition_name, mc.category,
           COUNT(DISTINCT s.admission_id)::HUGEINT AS n,
           COUNT(*)::HUGEINT AS r,
           SUM(CASE WHEN s.readmission_within_30days = 1 THEN 1 ELSE 0 END)::HUGEINT AS r30,
           SUM(s.length_of_stay_days)::HUGEINT AS ls,
           COUNT(s.length_of_stay_days)::HUGEINT AS ln,
           (SUM(b.total_charges) * 100)::HUGEINT AS cs,
           COUNT(b.total_charges)::HUGEINT AS cn
    FROM s JOIN medical_conditions mc ON s.primary_diagnosis_id = mc.condition_id
    LEFT JOIN billing b ON s.admission_id = b.admission_id
    GROUP BY mc.condition_name, mc.category
    HAVING COUNT(*) >= 10
)
SELECT condition_name, category,
       n::BIGINT AS total_admissions,
       r30::BIGINT AS readmissions_30day,
       ((2 * 100 * r30 * 100 + r) // (2 * r)) / 100.0 AS readmission_rate,
       CASE WHEN ln <> 0 THEN sign(ls) * ((2 * abs(ls) * 100 + ln) // (2 * ln)) / 100.0 END AS avg_los,
       CASE WHEN cn <> 0 THEN sign(cs) * ((2 * abs(cs) * 100 + 100 * cn) // (2 * 100 * cn)) / 100.0 END AS avg_cost
FROM g
ORDER BY readmission_rate DESC, condition_name
