-- Stored readmission columns against labels recomputed from the dates, per hospital.
WITH s AS (
    SELECT DISTINCT * FROM admissions
), best AS (
    SELECT q.admission_id,
           arg_max(c.admission_id, (c.discharge_date, -c.admission_id)) AS prior_id,
           max(c.discharge_date) AS prior_discharge
    FROM s q JOIN s c ON c.patient_id = q.patient_id AND c.admission_id <> q.admission_id
        AND c.discharge_date IS NOT NULL AND c.discharge_date < q.admission_date
    GROUP BY q.admission_id
), l AS (
    SELECT s.*, (epoch_us(s.admission_date) - epoch_us(best.prior_discharge)) // 86400000000 AS gap, best.prior_id
    FROM s LEFT JOIN best ON best.admission_id = s.admission_id
), x AS (
    SELECT *, CASE WHEN gap <= 30 THEN 1 ELSE 0 END AS n30, CASE WHEN gap <= 90 THEN 1 ELSE 0 END AS n90,
           CASE WHEN gap <= 90 THEN prior_id END AS nprev
    FROM l
)
SELECT hospital_id, COUNT(*)::BIGINT AS stays,
       SUM(CASE WHEN readmission_within_30days IS DISTINCT FROM n30 THEN 1 ELSE 0 END)::BIGINT AS mismatch_30day,
       SUM(CASE WHEN readmission_flag IS DISTINCT FROM n90 THEN 1 ELSE 0 END)::BIGINT AS mismatch_90day,
       SUM(CASE WHEN previous_admission_id IS DISTINCT FROM nprev THEN 1 ELSE 0 END)::BIGINT AS mismatch_previous,
       SUM(CASE WHEN readmission_within_30days = 1 THEN 1 ELSE 0 END)::BIGINT AS stored_30day,
       SUM(n30)::BIGINT AS recomputed_30day
FROM x GROUP BY hospital_id
