-- Full scan of the admissions table, duplicates kept.
SELECT * FROM admissions
