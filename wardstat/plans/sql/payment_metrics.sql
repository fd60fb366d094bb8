-- Bills dated in the trailing 12 months per hospital name and payment status.
WITH s AS (
    SELECT DISTINCT * FROM admissions
), j AS (
    SELECT h.hospital_name, b.*
    FROM billing b JOIN s ON b.admission_id = s.admission_id
    JOIN hospitals h ON s.hospital_id = h.hospital_id
    WHERE b.billing_date >= DATE '${cutoff12}'
), g AS (
    SELECT hospital_name, payment_status, COUNT(*) AS num_bills,
           SUM(total_charges) AS tb, SUM(insurance_covered) AS ic, SUM(patient_responsibility) AS po,
           SUM(CASE WHEN payment_status = 'Paid' THEN patient_responsibility ELSE 0 END) AS pcol,
           SUM(CASE WHEN payment_status IN ('Partial', 'Pending', 'Outstanding') THEN patient_responsibility ELSE 0 END) AS outst,
           SUM(CASE WHEN payment_date IS NOT NULL THEN payment_date - billing_date END)::HUGEINT AS ds,
           COUNT(CASE WHEN payment_date IS NOT NULL THEN 1 END)::HUGEINT AS dn
    FROM j GROUP BY hospital_name, payment_status
)
SELECT hospital_name, payment_status, num_bills::BIGINT AS num_bills,
       tb::DOUBLE AS total_billed, ic::DOUBLE AS insurance_collected, po::DOUBLE AS patient_owed,
       pcol::DOUBLE AS patient_collected, outst::DOUBLE AS outstanding_amount,
       CASE WHEN dn <> 0 THEN sign(ds) * ((2 * abs(ds) * 10 + dn) // (2 * dn)) / 10.0 END AS avg_days_to_payment
FROM g
ORDER BY hospital_name, outstanding_amount DESC NULLS FIRST, payment_status
