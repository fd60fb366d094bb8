-- Kaplan-Meier estimate of staying out of hospital, from all pairs of a discharge and a later admission.
WITH s AS (
    SELECT DISTINCT admission_id, patient_id, admission_date, discharge_date, mortality_flag, primary_diagnosis_id
    FROM admissions WHERE admission_date < TIMESTAMP '2025-01-01'
), i AS (
    SELECT q.admission_id, q.primary_diagnosis_id AS condition_id, q.discharge_date AS d, min(r.admission_date) AS back
    FROM s q LEFT JOIN s r ON r.patient_id = q.patient_id AND r.admission_id <> q.admission_id
        AND r.admission_date > q.discharge_date
    WHERE q.discharge_date < TIMESTAMP '2025-01-01' AND q.mortality_flag IS DISTINCT FROM 1
    GROUP BY ALL
), t AS (
    SELECT condition_id, back,
           (epoch_us(coalesce(back, TIMESTAMP '2025-01-01')) - epoch_us(d)) // 86400000000 AS t FROM i
), n AS (
    SELECT mc.condition_id, mc.condition_name, day::INTEGER AS day, count(*) FILTER (t >= day) AS at_risk,
           count(*) FILTER (t = day AND back IS NOT NULL) AS returned
    FROM t JOIN medical_conditions mc USING (condition_id), range(91) r(day)
    GROUP BY ALL
)
SELECT *, product(CASE WHEN at_risk = 0 THEN 1 ELSE 1 - returned / at_risk END)
              OVER (PARTITION BY condition_id ORDER BY day) AS share_not_returned
FROM n
