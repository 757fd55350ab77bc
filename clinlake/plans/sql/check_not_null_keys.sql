SELECT 'stg_patients' AS table_name, 'patient_id' AS key_column, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_rows FROM patients
UNION ALL SELECT 'stg_encounters', 'encounter_id', count(*) FILTER (WHERE encounter_id IS NULL) FROM encounters
UNION ALL SELECT 'stg_conditions', 'condition_id', count(*) FILTER (WHERE condition_id IS NULL) FROM conditions
UNION ALL SELECT 'stg_medications', 'medication_id', count(*) FILTER (WHERE medication_id IS NULL) FROM medications
