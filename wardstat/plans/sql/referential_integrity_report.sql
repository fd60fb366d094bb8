-- Orphan references per relation, since the source dropped its foreign keys.
SELECT 'departments.hospital_id->hospitals.hospital_id' AS relation, COUNT(c.hospital_id)::BIGINT AS child_rows,
       COUNT(c.hospital_id) FILTER (WHERE c.hospital_id NOT IN (SELECT hospital_id FROM hospitals WHERE hospital_id IS NOT NULL))::BIGINT AS orphan_rows,
       COUNT(DISTINCT c.hospital_id) FILTER (WHERE c.hospital_id NOT IN (SELECT hospital_id FROM hospitals WHERE hospital_id IS NOT NULL))::BIGINT AS orphan_values
FROM departments c
UNION ALL
SELECT 'admissions.patient_id->patients.patient_id', COUNT(c.patient_id),
       COUNT(c.patient_id) FILTER (WHERE c.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)),
       COUNT(DISTINCT c.patient_id) FILTER (WHERE c.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL))
FROM admissions c
UNION ALL
SELECT 'admissions.hospital_id->hospitals.hospital_id', COUNT(c.hospital_id),
       COUNT(c.hospital_id) FILTER (WHERE c.hospital_id NOT IN (SELECT hospital_id FROM hospitals WHERE hospital_id IS NOT NULL)),
       COUNT(DISTINCT c.hospital_id) FILTER (WHERE c.hospital_id NOT IN (SELECT hospital_id FROM hospitals WHERE hospital_id IS NOT NULL))
FROM admissions c
UNION ALL
SELECT 'admissions.department_id->departments.department_id', COUNT(c.department_id),
       COUNT(c.department_id) FILTER (WHERE c.department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)),
       COUNT(DISTINCT c.department_id) FILTER (WHERE c.department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL))
FROM admissions c
UNION ALL
SELECT 'admissions.primary_diagnosis_id->medical_conditions.condition_id', COUNT(c.primary_diagnosis_id),
       COUNT(c.primary_diagnosis_id) FILTER (WHERE c.primary_diagnosis_id NOT IN (SELECT condition_id FROM medical_conditions WHERE condition_id IS NOT NULL)),
       COUNT(DISTINCT c.primary_diagnosis_id) FILTER (WHERE c.primary_diagnosis_id NOT IN (SELECT condition_id FROM medical_conditions WHERE condition_id IS NOT NULL))
FROM admissions c
UNION ALL
SELECT 'admissions.previous_admission_id->admissions.admission_id', COUNT(c.previous_admission_id),
       COUNT(c.previous_admission_id) FILTER (WHERE c.previous_admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL)),
       COUNT(DISTINCT c.previous_admission_id) FILTER (WHERE c.previous_admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL))
FROM admissions c
UNION ALL
SELECT 'billing.admission_id->admissions.admission_id', COUNT(c.admission_id),
       COUNT(c.admission_id) FILTER (WHERE c.admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL)),
       COUNT(DISTINCT c.admission_id) FILTER (WHERE c.admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL))
FROM billing c
UNION ALL
SELECT 'lab_results.admission_id->admissions.admission_id', COUNT(c.admission_id),
       COUNT(c.admission_id) FILTER (WHERE c.admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL)),
       COUNT(DISTINCT c.admission_id) FILTER (WHERE c.admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL))
FROM lab_results c
UNION ALL
SELECT 'patient_procedures.admission_id->admissions.admission_id', COUNT(c.admission_id),
       COUNT(c.admission_id) FILTER (WHERE c.admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL)),
       COUNT(DISTINCT c.admission_id) FILTER (WHERE c.admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL))
FROM patient_procedures c
UNION ALL
SELECT 'patient_medications.admission_id->admissions.admission_id', COUNT(c.admission_id),
       COUNT(c.admission_id) FILTER (WHERE c.admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL)),
       COUNT(DISTINCT c.admission_id) FILTER (WHERE c.admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL))
FROM patient_medications c
UNION ALL
SELECT 'patient_medical_history.patient_id->patients.patient_id', COUNT(c.patient_id),
       COUNT(c.patient_id) FILTER (WHERE c.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)),
       COUNT(DISTINCT c.patient_id) FILTER (WHERE c.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL))
FROM patient_medical_history c
UNION ALL
SELECT 'patient_medical_history.condition_id->medical_conditions.condition_id', COUNT(c.condition_id),
       COUNT(c.condition_id) FILTER (WHERE c.condition_id NOT IN (SELECT condition_id FROM medical_conditions WHERE condition_id IS NOT NULL)),
       COUNT(DISTINCT c.condition_id) FILTER (WHERE c.condition_id NOT IN (SELECT condition_id FROM medical_conditions WHERE condition_id IS NOT NULL))
FROM patient_medical_history c
