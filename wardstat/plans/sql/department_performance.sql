-- Per department over the trailing 12 months; the hospital is the department's own.
WITH s AS (
    SELECT DISTINCT * FROM admissions WHERE admission_date >= TIMESTAMP '${cutoff12} 00:00:00'
), j AS (
    SELECT d.department_id, d.department_name, h.hospital_name, d.total_beds,
           s.admission_id, s.length_of_stay_days, s.readmission_within_30days, b.total_charges
    FROM departments d
    JOIN hospitals h ON d.hospital_id = h.hospital_id
    JOIN s ON d.department_id = s.department_id
    LEFT JOIN billing b ON s.admission_id = b.admission_id
), g AS (
    SELECT department_id, department_name, hospital_name, total_beds,
           COUNT(DISTINCT admission_id)::HUGEINT AS n,
           COUNT(*)::HUGEINT AS r,
           SUM(length_of_stay_days)::HUGEINT AS ls,
           COUNT(length_of_stay_days)::HUGEINT AS ln,
           SUM(CASE WHEN readmission_within_30days = 1 THEN 1 ELSE 0 END)::HUGEINT AS r30,
           (SUM(total_charges) * 100)::HUGEINT AS cs,
           COUNT(total_charges)::HUGEINT AS cn
    FROM j GROUP BY department_id, department_name, hospital_name, total_beds
)
SELECT department_id, department_name, hospital_name,
       n::BIGINT AS total_admissions,
       CASE WHEN ln <> 0 THEN sign(ls) * ((2 * abs(ls) * 100 + ln) // (2 * ln)) / 100.0 END AS avg_los,
       CASE WHEN r <> 0 THEN ((2 * 100 * r30 * 100 + r) // (2 * r)) / 100.0 END AS readmission_rate,
       CASE WHEN cn <> 0 THEN sign(cs) * ((2 * abs(cs) * 100 + 100 * cn) // (2 * 100 * cn)) / 100.0 END AS avg_revenue_per_admission,
       CASE WHEN total_beds > 0 AND ln <> 0 THEN
           sign(ls) * ((2 * abs(100 * n * ls) * 100 + ln * 365 * total_beds) // (2 * ln * 365 * total_beds)) / 100.0
       END AS utilization_rate
FROM g
ORDER BY total_admissions DESC, department_id
