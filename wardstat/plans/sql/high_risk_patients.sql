-- Patient risk profile over the trailing 24 months. Every stay is repeated for each
-- history row of its patient and each of its bills, and measures run over those rows.
WITH joined_rows AS (
    SELECT stay.*, history.condition_id, bill.total_charges
    FROM (SELECT DISTINCT * FROM admissions WHERE admission_date >= TIMESTAMP '${cutoff24} 00:00:00') AS stay
    LEFT JOIN patient_medical_history AS history USING (patient_id)
    LEFT JOIN billing AS bill USING (admission_id)
), totals AS (
    SELECT patient_id,
           count(DISTINCT admission_id) AS stays,
           count(*) FILTER (readmission_within_30days = 1) AS returns,
           count(*) FILTER (icu_stay_flag = 1) AS icu,
           count(DISTINCT condition_id) AS conditions,
           max(admission_date) AS latest,
           sum(length_of_stay_days)::HUGEINT AS days,
           count(length_of_stay_days)::HUGEINT AS stays_with_days,
           sum(total_charges)::DOUBLE AS charges
    FROM joined_rows
    GROUP BY patient_id
), profile AS (
    SELECT totals.*,
           concat(first_name, ' ', last_name) AS full_name,
           (date_diff('day', date_of_birth, DATE '${as_of}') * 4 // 1461)::INTEGER AS age,
           -- hundredths of a day, halves away from zero
           CASE WHEN stays_with_days > 0
                THEN sign(days) * ((200 * abs(days) + stays_with_days) // (2 * stays_with_days)) / 100.0 END AS mean_days
    FROM totals JOIN patients USING (patient_id)
)
SELECT patient_id,
       full_name AS patient_name,
       age AS current_age,
       stays::BIGINT AS total_admissions,
       returns::BIGINT AS num_readmissions,
       latest AS last_admission_date,
       ((epoch_us(TIMESTAMP '${as_of} 00:00:00') - epoch_us(latest)) // 86400000000)::INTEGER AS days_since_last_admission,
       mean_days AS avg_los,
       icu::BIGINT AS icu_admissions,
       conditions::BIGINT AS num_chronic_conditions,
       charges AS lifetime_costs,
       (least(4 * stays, 20) + 15 * returns + 10 * icu + 5 * conditions
        + CASE WHEN age > 75 THEN 15 WHEN age > 65 THEN 10 ELSE 5 END
        + CASE WHEN mean_days > 10 THEN 15 WHEN mean_days > 5 THEN 10 ELSE 5 END)::BIGINT AS risk_score
FROM profile
ORDER BY risk_score DESC, patient_id
