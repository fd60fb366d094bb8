-- Distinct abnormal and critical lab results per stay once every result has arrived.
SELECT admission_id, COUNT(DISTINCT lab_result_id)::BIGINT AS abnormal_labs,
       COUNT(DISTINCT CASE WHEN abnormal_flag = 'Critical' THEN lab_result_id END)::BIGINT AS critical_labs
FROM lab_results
WHERE abnormal_flag IS NOT NULL AND abnormal_flag != 'Normal'
GROUP BY admission_id
