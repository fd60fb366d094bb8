-- All-history network revenue by admission month; only billed stays.
WITH s AS (
    SELECT DISTINCT * FROM admissions
), g AS (
    SELECT strftime(s.admission_date, '%Y-%m') AS year_month, year(s.admission_date) AS year,
           month(s.admission_date) AS month,
           COUNT(DISTINCT s.admission_id) AS n, SUM(b.total_charges) AS rev,
           (SUM(b.total_charges) * 100)::HUGEINT AS cs, COUNT(b.total_charges)::HUGEINT AS cn
    FROM s JOIN billing b ON s.admission_id = b.admission_id
    GROUP BY 1, 2, 3
)
SELECT year_month, year::INTEGER AS year, month::INTEGER AS month, n::BIGINT AS total_admissions,
       rev::DOUBLE AS total_revenue,
       CASE WHEN cn <> 0 THEN sign(cs) * ((2 * abs(cs) * 100 + 100 * cn) // (2 * 100 * cn)) / 100.0 END AS avg_revenue_per_admission
FROM g
ORDER BY year_month DESC
