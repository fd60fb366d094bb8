-- Data lines written per table extract.
SELECT 'hospitals' AS extract_name, COUNT(*)::BIGINT AS row_count, true AS ok FROM hospitals
UNION ALL SELECT 'departments', COUNT(*), true FROM departments
UNION ALL SELECT 'medical_conditions', COUNT(*), true FROM medical_conditions
UNION ALL SELECT 'patients', COUNT(*), true FROM patients
UNION ALL SELECT 'admissions', COUNT(*), true FROM admissions
UNION ALL SELECT 'billing', COUNT(*), true FROM billing
UNION ALL SELECT 'lab_results', COUNT(*), true FROM lab_results
UNION ALL SELECT 'patient_procedures', COUNT(*), true FROM patient_procedures
UNION ALL SELECT 'patient_medications', COUNT(*), true FROM patient_medications
UNION ALL SELECT 'patient_medical_history', COUNT(*), true FROM patient_medical_history
