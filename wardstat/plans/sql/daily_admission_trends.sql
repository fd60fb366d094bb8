-- Daily admissions over the trailing 24 months with row-based moving averages.
WITH s AS (
    SELECT DISTINCT * FROM admissions WHERE admission_date >= TIMESTAMP '${cutoff24} 00:00:00'
), d AS (
    SELECT CAST(admission_date AS DATE) AS admission_date, COUNT(*)::HUGEINT AS c FROM s GROUP BY 1
), w AS (
    SELECT admission_date, c,
           SUM(c) OVER (ORDER BY admission_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::HUGEINT AS s7,
           COUNT(c) OVER (ORDER BY admission_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::HUGEINT AS n7,
           SUM(c) OVER (ORDER BY admission_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)::HUGEINT AS s30,
           COUNT(c) OVER (ORDER BY admission_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)::HUGEINT AS n30,
           LAG(c, 365) OVER (ORDER BY admission_date) AS prior
    FROM d
)
SELECT admission_date, c::BIGINT AS daily_admissions,
       ((2 * s7 * 100 + n7) // (2 * n7)) / 100.0 AS ma_7day,
       ((2 * s30 * 100 + n30) // (2 * n30)) / 100.0 AS ma_30day,
       prior::BIGINT AS admissions_prior_year,
       CASE WHEN prior <> 0 THEN sign(c - prior) * ((2 * abs(100 * (c - prior)) * 100 + prior) // (2 * prior)) / 100.0 END AS yoy_growth_pct
FROM w
ORDER BY admission_date DESC
