-- Per hospital over the trailing 12 months, measured over stay x bill rows.
-- RR(n, d, k): n / d rounded half away from zero to k places, exact on integers.
WITH s AS (
    SELECT DISTINCT * FROM admissions WHERE admission_date >= TIMESTAMP '${cutoff12} 00:00:00'
), j AS (
    SELECT s.*, b.total_charges
    FROM s JOIN hospitals h ON h.hospital_id = s.hospital_id
    LEFT JOIN billing b ON b.admission_id = s.admission_id
), g AS (
    SELECT hospital_id,
           COUNT(DISTINCT admission_id)::HUGEINT AS n,
           COUNT(DISTINCT patient_id)::HUGEINT AS up,
           COUNT(*)::HUGEINT AS r,
           SUM(length_of_stay_days)::HUGEINT AS ls,
           COUNT(length_of_stay_days)::HUGEINT AS ln,
           SUM(CASE WHEN readmission_within_30days = 1 THEN 1 ELSE 0 END)::HUGEINT AS r30,
           SUM(CASE WHEN mortality_flag = 1 THEN 1 ELSE 0 END)::HUGEINT AS m,
           (SUM(total_charges) * 100)::HUGEINT AS cs,
           COUNT(total_charges)::HUGEINT AS cn
    FROM j GROUP BY hospital_id
)
SELECT h.hospital_id, h.hospital_name, h.city, h.state,
       g.n::BIGINT AS total_admissions,
       g.up::BIGINT AS unique_patients,
       CASE WHEN ln <> 0 THEN sign(ls) * ((2 * abs(ls) * 100 + ln) // (2 * ln)) / 100.0 END AS avg_length_of_stay,
       CASE WHEN r <> 0 THEN ((2 * 100 * r30 * 100 + r) // (2 * r)) / 100.0 END AS readmission_rate_30day,
       CASE WHEN r <> 0 THEN ((2 * 100 * m * 100 + r) // (2 * r)) / 100.0 END AS mortality_rate,
       CASE WHEN cn <> 0 THEN sign(cs) * ((2 * abs(cs) * 100 + 100 * cn) // (2 * 100 * cn)) / 100.0 END AS avg_charges_per_admission,
       (cs / 100.0)::DOUBLE AS total_revenue,
       h.total_beds,
       CASE WHEN h.total_beds > 0 AND ln <> 0 THEN
           sign(ls) * ((2 * abs(100 * n * ls) * 100 + ln * 365 * h.total_beds) // (2 * ln * 365 * h.total_beds)) / 100.0
       END AS bed_occupancy_rate
FROM g JOIN hospitals h ON h.hospital_id = g.hospital_id
