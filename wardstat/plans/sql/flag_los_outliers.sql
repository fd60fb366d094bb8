-- Stays of the trailing 12 months outside their diagnosis's interquartile fences.
WITH s AS (
    SELECT DISTINCT a.*, mc.condition_name FROM admissions a
    JOIN medical_conditions mc ON a.primary_diagnosis_id = mc.condition_id
    WHERE a.admission_date >= TIMESTAMP '${cutoff12} 00:00:00'
), q AS (
    SELECT condition_name, quantile_cont(length_of_stay_days, 0.25) AS q1, quantile_cont(length_of_stay_days, 0.75) AS q3
    FROM s GROUP BY condition_name
), f AS (
    SELECT condition_name, q3 + 1.5 * (q3 - q1) AS upper, q1 - 1.5 * (q3 - q1) AS lower FROM q
)
SELECT s.admission_id, s.condition_name, s.length_of_stay_days,
       round(f.upper, 2) AS upper_fence, round(f.lower, 2) AS lower_fence,
       CASE WHEN s.length_of_stay_days > f.upper THEN 'high' ELSE 'low' END AS outlier
FROM s JOIN f ON s.condition_name = f.condition_name
WHERE s.length_of_stay_days > f.upper OR s.length_of_stay_days < f.lower
