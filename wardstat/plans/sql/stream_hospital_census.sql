-- Admitted, discharged, open stays and deaths per hospital once every stay has arrived.
WITH s AS (SELECT DISTINCT * FROM admissions)
SELECT hospital_id, COUNT(*)::BIGINT AS admitted, COUNT(discharge_date)::BIGINT AS discharged,
       (COUNT(*) - COUNT(discharge_date))::BIGINT AS open_stays,
       SUM(CASE WHEN mortality_flag = 1 THEN 1 ELSE 0 END)::BIGINT AS deaths
FROM s GROUP BY hospital_id
