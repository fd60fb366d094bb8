-- Per admission type with case and spaces folded: stays, mean stay, mortality and ICU rates.
WITH s AS (
    SELECT DISTINCT * FROM admissions
), g AS (
    SELECT upper(substr(lower(trim(admission_type)), 1, 1)) || substr(lower(trim(admission_type)), 2) AS admission_type,
           COUNT(*)::HUGEINT AS n, SUM(length_of_stay_days)::HUGEINT AS ls, COUNT(length_of_stay_days)::HUGEINT AS ln,
           SUM(CASE WHEN mortality_flag = 1 THEN 1 ELSE 0 END)::HUGEINT AS d,
           SUM(CASE WHEN icu_stay_flag = 1 THEN 1 ELSE 0 END)::HUGEINT AS icu
    FROM s GROUP BY 1
)
SELECT admission_type, n::BIGINT AS stays,
       CASE WHEN ln <> 0 THEN sign(ls) * ((2 * abs(ls) * 100 + ln) // (2 * ln)) / 100.0 END AS avg_los,
       ((2 * 100 * d * 100 + n) // (2 * n)) / 100.0 AS mortality_rate,
       ((2 * 100 * icu * 100 + n) // (2 * n)) / 100.0 AS icu_rate
FROM g
