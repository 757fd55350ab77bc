SELECT 'stg_patients' AS table_name, patient_id AS key_value, CAST(count(*) AS BIGINT) AS copies FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL SELECT 'stg_encounters', encounter_id, count(*) FROM encounters WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING count(*) > 1
UNION ALL SELECT 'stg_conditions', condition_id, count(*) FROM conditions WHERE condition_id IS NOT NULL GROUP BY condition_id HAVING count(*) > 1
UNION ALL SELECT 'stg_medications', medication_id, count(*) FROM medications WHERE medication_id IS NOT NULL GROUP BY medication_id HAVING count(*) > 1
