-- Bill counts and exact amounts per payment status once every bill has arrived.
WITH b AS (SELECT DISTINCT * FROM billing)
SELECT payment_status, COUNT(*)::BIGINT AS num_bills,
       CAST(SUM(total_charges) AS DECIMAL(24, 2)) AS total_billed,
       CAST(SUM(insurance_covered) AS DECIMAL(24, 2)) AS insurance_collected,
       CAST(SUM(patient_responsibility) AS DECIMAL(24, 2)) AS patient_owed
FROM b GROUP BY payment_status
