-- Stay-length distribution per diagnosis over the trailing 12 months.
WITH s AS (
    SELECT DISTINCT * FROM admissions WHERE admission_date >= TIMESTAMP '${cutoff12} 00:00:00'
), g AS (
    SELECT mc.condition_name,
           COUNT(*) AS total_cases,
           SUM(length_of_stay_days)::HUGEINT AS ls,
           COUNT(length_of_stay_days)::HUGEINT AS ln,
           CASE WHEN COUNT(length_of_stay_days) = 1 THEN 0.0 ELSE stddev_samp(length_of_stay_days) END AS sd,
           quantile_cont(length_of_stay_days, 0.25) AS q1,
           quantile_cont(length_of_stay_days, 0.5) AS q2,
           quantile_cont(length_of_stay_days, 0.75) AS q3
    FROM s JOIN medical_conditions mc ON s.primary_diagnosis_id = mc.condition_id
    GROUP BY mc.condition_name
)
SELECT condition_name, total_cases::BIGINT AS total_cases,
       CASE WHEN ln <> 0 THEN sign(ls) * ((2 * abs(ls) * 100 + ln) // (2 * ln)) / 100.0 END AS avg_los,
       round(sd, 2) AS std_dev, round(q2, 2) AS median_los, round(q1, 2) AS q1_los, round(q3, 2) AS q3_los,
       round(q3 + 1.5 * (q3 - q1), 2) AS upper_outlier_threshold,
       round(q1 - 1.5 * (q3 - q1), 2) AS lower_outlier_threshold
FROM g
ORDER BY total_cases DESC, condition_name
