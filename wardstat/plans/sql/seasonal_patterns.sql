-- Admission mix by month, weekday and diagnosis category over the trailing 24 months.
WITH s AS (
    SELECT DISTINCT * FROM admissions WHERE admission_date >= TIMESTAMP '${cutoff24} 00:00:00'
), g AS (
    SELECT month(s.admission_date) AS month_num,
           rpad(strftime(s.admission_date, '%B'), 9, ' ') AS month_name,
           rpad(strftime(s.admission_date, '%A'), 9, ' ') AS day_of_week,
           mc.category AS diagnosis_category,
           COUNT(*)::HUGEINT AS c,
           SUM(s.length_of_stay_days)::HUGEINT AS ls,
           COUNT(s.length_of_stay_days)::HUGEINT AS ln
    FROM s JOIN medical_conditions mc ON s.primary_diagnosis_id = mc.condition_id
    GROUP BY 1, 2, 3, 4
), w AS (
    SELECT *, SUM(c) OVER (PARTITION BY month_num)::HUGEINT AS mt FROM g
)
SELECT month_num::INTEGER AS month_num, month_name, day_of_week, diagnosis_category,
       c::BIGINT AS admission_count,
       CASE WHEN ln <> 0 THEN sign(ls) * ((2 * abs(ls) * 100 + ln) // (2 * ln)) / 100.0 END AS avg_los,
       ((2 * 100 * c * 100 + mt) // (2 * mt)) / 100.0 AS pct_of_month_admissions
FROM w
ORDER BY month_num, admission_count DESC, day_of_week, diagnosis_category
