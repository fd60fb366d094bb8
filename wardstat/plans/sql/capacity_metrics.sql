-- Bed occupancy, turnover and spare capacity per department over the trailing 12 months.
WITH s AS (
    SELECT DISTINCT * FROM admissions WHERE admission_date >= TIMESTAMP '${cutoff12} 00:00:00'
), g AS (
    SELECT h.hospital_name, d.department_name, d.total_beds, d.department_id,
           COUNT(DISTINCT s.admission_id)::HUGEINT AS n,
           SUM(s.length_of_stay_days)::HUGEINT AS used,
           COUNT(s.length_of_stay_days)::HUGEINT AS ln
    FROM hospitals h JOIN departments d ON h.hospital_id = d.hospital_id
    JOIN s ON d.department_id = s.department_id
    GROUP BY h.hospital_name, d.department_name, d.total_beds, d.department_id
), x AS (
    SELECT *, 365 * total_beds::HUGEINT - used AS spare FROM g
)
SELECT hospital_name, department_name, total_beds,
       n::BIGINT AS total_admissions_ytd,
       CASE WHEN ln <> 0 THEN sign(used) * ((2 * abs(used) * 100 + ln) // (2 * ln)) / 100.0 END AS avg_los,
       CASE WHEN total_beds <> 0 THEN sign(used) * sign(total_beds) * ((2 * abs(100 * used) * 100 + abs(365 * total_beds)) // (2 * abs(365 * total_beds))) / 100.0 END AS occupancy_rate,
       CASE WHEN total_beds <> 0 THEN sign(total_beds) * ((2 * n * 100 + abs(total_beds)) // (2 * abs(total_beds))) / 100.0 END AS bed_turnover_ratio,
       CASE WHEN total_beds <> 0 THEN sign(spare) * ((2 * abs(spare) * 10 + 365) // (2 * 365)) / 10.0 END AS avg_available_beds,
       CASE WHEN used <> 0 THEN sign(spare * ln) * sign(used) * ((2 * abs(spare * ln) + abs(used)) // (2 * abs(used)))::DOUBLE END AS potential_additional_admissions
FROM x
ORDER BY occupancy_rate DESC NULLS FIRST, department_id
