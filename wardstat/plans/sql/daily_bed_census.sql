-- Every stay joined with every day of 2024 that it spends in its hospital.
WITH s AS (
    SELECT DISTINCT admission_id, hospital_id, admission_date::DATE AS a, discharge_date::DATE AS d FROM admissions
), c AS (
    SELECT h.hospital_id, h.total_beds, day::DATE AS census_date
    FROM hospitals h, range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) r(day)
), n AS (
    SELECT c.hospital_id, c.census_date,
           count(*) FILTER (s.a <= c.census_date AND (s.d IS NULL OR c.census_date < s.d)) AS occupied_beds,
           count(*) FILTER (s.a = c.census_date) AS admitted,
           count(*) FILTER (s.d = c.census_date) AS discharged
    FROM c JOIN s ON s.hospital_id = c.hospital_id
    GROUP BY ALL
)
SELECT c.hospital_id, c.census_date, coalesce(n.occupied_beds, 0)::BIGINT AS occupied_beds,
       coalesce(n.admitted, 0)::BIGINT AS admitted, coalesce(n.discharged, 0)::BIGINT AS discharged, c.total_beds,
       CASE WHEN c.total_beds <> 0
            THEN ((2 * coalesce(n.occupied_beds, 0) * 10000 + c.total_beds) // (2 * c.total_beds)) / 100 END
           ::DOUBLE AS occupancy_rate
FROM c LEFT JOIN n USING (hospital_id, census_date)
