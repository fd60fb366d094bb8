-- Lab results per hospital and test code, with abnormal results (flag present and not 'normal'
-- in any case or spacing), their share, and stays tested.
WITH s AS (
    SELECT DISTINCT admission_id, hospital_id FROM admissions
), l AS (
    SELECT DISTINCT * FROM lab_results
), g AS (
    SELECT s.hospital_id, l.test_code, COUNT(*)::HUGEINT AS r,
           SUM(CASE WHEN l.abnormal_flag IS NOT NULL AND lower(trim(l.abnormal_flag)) <> 'normal' THEN 1 ELSE 0 END)::HUGEINT AS a,
           COUNT(DISTINCT l.admission_id) AS st
    FROM l JOIN s ON s.admission_id = l.admission_id
    GROUP BY s.hospital_id, l.test_code
)
SELECT hospital_id, test_code, r::BIGINT AS results, a::BIGINT AS abnormal_results,
       ((2 * 100 * a * 100 + r) // (2 * r)) / 100.0 AS abnormal_pct, st::BIGINT AS stays_tested
FROM g
