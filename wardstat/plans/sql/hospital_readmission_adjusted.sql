-- Observed and expected 30-day readmissions, each stay expecting the rate of its group.
WITH s AS (
    SELECT DISTINCT a.admission_id, h.hospital_id, h.hospital_name, mc.category,
           CASE WHEN patient_age_at_admission < 40 THEN 1 WHEN patient_age_at_admission < 60 THEN 2
                WHEN patient_age_at_admission < 75 THEN 3 ELSE 4 END AS age,
           coalesce(icu_stay_flag = 1, false) AS icu, coalesce(readmission_within_30days = 1, false)::INTEGER AS f
    FROM admissions a JOIN hospitals h USING (hospital_id)
    JOIN medical_conditions mc ON mc.condition_id = a.primary_diagnosis_id
    WHERE a.admission_date >= TIMESTAMP '2024-01-01'
), r AS (
    SELECT *, avg(f) OVER (PARTITION BY age, category, icu) AS rate, avg(f) OVER () AS overall FROM s
), h AS (
    SELECT hospital_id, hospital_name, count(*) AS total_admissions, sum(f)::BIGINT AS observed, sum(rate) AS expected,
           any_value(overall) AS overall
    FROM r GROUP BY ALL
)
SELECT hospital_id, hospital_name, total_admissions, observed, expected,
       CASE WHEN expected > 0 THEN observed / expected END AS observed_to_expected,
       CASE WHEN expected > 0 THEN 100 * observed / expected * overall END AS adjusted_rate
FROM h
