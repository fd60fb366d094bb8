-- After every file is processed the sink holds one row per stay.
SELECT DISTINCT admission_id, patient_id, hospital_id, department_id, admission_date, discharge_date,
       primary_diagnosis_id, length_of_stay_days, readmission_within_30days, mortality_flag, created_date
FROM admissions
