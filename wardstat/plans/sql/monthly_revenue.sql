-- Billed revenue per department and admission month over the trailing 24 months.
WITH s AS (
    SELECT DISTINCT * FROM admissions WHERE admission_date >= TIMESTAMP '${cutoff24} 00:00:00'
), g AS (
    SELECT strftime(s.admission_date, '%Y-%m') AS year_month,
           year(s.admission_date) AS year, month(s.admission_date) AS month,
           d.department_id, d.department_name, h.hospital_name,
           COUNT(DISTINCT s.admission_id) AS n,
           SUM(b.total_charges) AS rev,
           SUM(b.insurance_covered) AS ins,
           SUM(b.patient_responsibility) AS pat,
           (SUM(b.total_charges) * 100)::HUGEINT AS cs,
           COUNT(b.total_charges)::HUGEINT AS cn
    FROM s JOIN departments d ON s.department_id = d.department_id
    JOIN hospitals h ON s.hospital_id = h.hospital_id
    JOIN billing b ON s.admission_id = b.admission_id
    GROUP BY 1, 2, 3, 4, 5, 6
), w AS (
    SELECT *, (LAG(rev) OVER (PARTITION BY department_id ORDER BY year_month, hospital_name) * 100)::HUGEINT AS pc
    FROM g
)
SELECT year_month, year::INTEGER AS year, month::INTEGER AS month, department_name, hospital_name,
       n::BIGINT AS total_admissions,
       rev::DOUBLE AS total_revenue, ins::DOUBLE AS insurance_revenue, pat::DOUBLE AS patient_revenue,
       CASE WHEN cn <> 0 THEN sign(cs) * ((2 * abs(cs) * 100 + 100 * cn) // (2 * 100 * cn)) / 100.0 END AS avg_revenue_per_admission,
       CASE WHEN pc <> 0 THEN sign(cs - pc) * sign(pc) * ((2 * abs(100 * (cs - pc)) * 100 + abs(pc)) // (2 * abs(pc))) / 100.0 END AS revenue_growth_pct
FROM w
ORDER BY year_month DESC, total_revenue DESC NULLS FIRST, department_id, hospital_name
