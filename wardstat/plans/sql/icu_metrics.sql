-- ICU stays of the trailing 12 months per hospital name and department name.
WITH s AS (
    SELECT DISTINCT * FROM admissions
    WHERE icu_stay_flag = 1 AND admission_date >= TIMESTAMP '${cutoff12} 00:00:00'
), g AS (
    SELECT h.hospital_name, d.department_name,
           COUNT(DISTINCT s.admission_id) AS n,
           COUNT(*)::HUGEINT AS r,
           SUM(s.icu_days)::HUGEINT AS isum, COUNT(s.icu_days)::HUGEINT AS icn,
           SUM(CASE WHEN s.mortality_flag = 1 THEN 1 ELSE 0 END)::HUGEINT AS m,
           SUM(CASE WHEN s.readmission_within_30days = 1 THEN 1 ELSE 0 END)::HUGEINT AS r30,
           (SUM(b.total_charges) * 100)::HUGEINT AS cs, COUNT(b.total_charges)::HUGEINT AS cn
    FROM s JOIN hospitals h ON s.hospital_id = h.hospital_id
    JOIN departments d ON s.department_id = d.department_id
    LEFT JOIN billing b ON s.admission_id = b.admission_id
    GROUP BY h.hospital_name, d.department_name
)
SELECT hospital_name, department_name, n::BIGINT AS total_icu_admissions,
       CASE WHEN icn <> 0 THEN sign(isum) * ((2 * abs(isum) * 100 + icn) // (2 * icn)) / 100.0 END AS avg_icu_days,
       ((2 * 100 * m * 100 + r) // (2 * r)) / 100.0 AS icu_mortality_rate,
       ((2 * 100 * r30 * 100 + r) // (2 * r)) / 100.0 AS icu_readmission_rate,
       CASE WHEN cn <> 0 THEN sign(cs) * ((2 * abs(cs) * 100 + 100 * cn) // (2 * 100 * cn)) / 100.0 END AS avg_cost_per_icu_stay
FROM g
ORDER BY total_icu_admissions DESC, hospital_name, department_name
