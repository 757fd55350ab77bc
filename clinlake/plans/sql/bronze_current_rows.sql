SELECT 'patients' AS table_name, patient_id AS record_id, max(_loaded_at) AS _loaded_at, CAST(count(*) AS BIGINT) AS copies FROM patients WHERE patient_id IS NOT NULL GROUP BY 2
UNION ALL SELECT 'encounters', encounter_id, max(_loaded_at), count(*) FROM encounters WHERE encounter_id IS NOT NULL GROUP BY 2
UNION ALL SELECT 'conditions', condition_id, max(_loaded_at), count(*) FROM conditions WHERE condition_id IS NOT NULL GROUP BY 2
UNION ALL SELECT 'medications', medication_id, max(_loaded_at), count(*) FROM medications WHERE medication_id IS NOT NULL GROUP BY 2
