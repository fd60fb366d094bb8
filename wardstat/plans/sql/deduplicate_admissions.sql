-- One row per stay: re-sent copies are identical in every column.
SELECT DISTINCT * FROM admissions
