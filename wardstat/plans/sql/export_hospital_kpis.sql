-- All-history hospital extract; idle hospitals have 0 stays and NULL measures.
WITH s AS (
    SELECT DISTINCT * FROM admissions
), j AS (
    SELECT h.hospital_id, s.admission_id, s.patient_id, s.length_of_stay_days, s.readmission_within_30days,
           b.total_charges
    FROM hospitals h LEFT JOIN s ON h.hospital_id = s.hospital_id
    LEFT JOIN billing b ON s.admission_id = b.admission_id
), g AS (
    SELECT hospital_id,
           COUNT(DISTINCT admission_id) AS n, COUNT(DISTINCT patient_id) AS up,
           COUNT(admission_id)::HUGEINT AS r,
           SUM(length_of_stay_days)::HUGEINT AS ls, COUNT(length_of_stay_days)::HUGEINT AS ln,
           SUM(CASE WHEN readmission_within_30days = 1 THEN 1 ELSE 0 END)::HUGEINT AS r30,
           (SUM(total_charges) * 100)::HUGEINT AS cs, COUNT(total_charges)::HUGEINT AS cn
    FROM j GROUP BY hospital_id
)
SELECT h.hospital_id, h.hospital_name, h.city, h.state, h.total_beds,
       g.n::BIGINT AS total_admissions, g.up::BIGINT AS unique_patients,
       CASE WHEN ln <> 0 THEN sign(ls) * ((2 * abs(ls) * 100 + ln) // (2 * ln)) / 100.0 END AS avg_length_of_stay,
       CASE WHEN r <> 0 THEN ((2 * 100 * r30 * 100 + r) // (2 * r)) / 100.0 END AS readmission_rate_30day,
       CASE WHEN cn <> 0 THEN sign(cs) * ((2 * abs(cs) * 100 + 100 * cn) // (2 * 100 * cn)) / 100.0 END AS avg_charges_per_admission
FROM g JOIN hospitals h ON h.hospital_id = g.hospital_id
