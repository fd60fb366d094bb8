-- Chains of stored previous-stay links to any depth; a root has no previous stay
-- or points at no stay.  Walks start at roots, so cycles are never entered.
WITH RECURSIVE s AS (
    SELECT DISTINCT admission_id, patient_id, admission_date, previous_admission_id FROM admissions
), n AS (
    SELECT s.*, CASE WHEN p.admission_id IS NULL THEN NULL ELSE s.previous_admission_id END AS parent
    FROM s LEFT JOIN (SELECT admission_id FROM s) p ON p.admission_id = s.previous_admission_id
), walk AS (
    SELECT admission_id AS root_id, admission_id, admission_date, 1 AS depth FROM n WHERE parent IS NULL
    UNION ALL
    SELECT w.root_id, c.admission_id, c.admission_date, w.depth + 1
    FROM walk w JOIN n c ON c.parent = w.admission_id
), g AS (
    SELECT root_id, COUNT(*) AS stays, MAX(depth) AS depth,
           MIN(admission_date) AS first_admission_date, MAX(admission_date) AS last_admission_date
    FROM walk GROUP BY root_id HAVING COUNT(*) >= 2
)
SELECT g.root_id AS root_admission_id, n.patient_id, g.stays::BIGINT AS stays, g.depth::INTEGER AS depth,
       g.first_admission_date, g.last_admission_date
FROM g JOIN n ON n.admission_id = g.root_id
