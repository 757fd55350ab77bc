SELECT table_name, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (
SELECT 'stg_patients' AS table_name, 'patient_id' AS column_name, 'unique' AS check_name, 'error' AS severity,
  CAST((SELECT count(*) FROM (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'stg_patients', 'patient_id', 'not_null', 'error', (SELECT count(*) FROM patients WHERE patient_id IS NULL)
UNION ALL SELECT 'stg_encounters', 'encounter_id', 'unique', 'error', (SELECT count(*) FROM (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_encounters', 'encounter_id', 'not_null', 'error', (SELECT count(*) FROM encounters WHERE encounter_id IS NULL)
UNION ALL SELECT 'stg_conditions', 'condition_id', 'unique', 'error', (SELECT count(*) FROM (SELECT condition_id FROM conditions WHERE condition_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_conditions', 'condition_id', 'not_null', 'error', (SELECT count(*) FROM conditions WHERE condition_id IS NULL)
UNION ALL SELECT 'stg_medications', 'medication_id', 'unique', 'error', (SELECT count(*) FROM (SELECT medication_id FROM medications WHERE medication_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_medications', 'medication_id', 'not_null', 'error', (SELECT count(*) FROM medications WHERE medication_id IS NULL)
UNION ALL SELECT 'stg_patients', 'gender', 'accepted_values', 'error', (SELECT count(*) FROM patients WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female', 'other', 'unknown'))
UNION ALL SELECT 'stg_encounters', 'patient_id', 'relationships', 'error', (SELECT count(*) FROM encounters e WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id))
UNION ALL SELECT 'stg_medications', 'medication_code', 'not_null', 'warn', (SELECT count(*) FROM medications WHERE medication_code IS NULL)
)
