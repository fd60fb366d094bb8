-- A non-empty diagnosis table is returned unchanged.
SELECT * FROM medical_conditions
