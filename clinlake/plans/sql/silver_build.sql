SELECT 'stg_patients' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM patients
UNION ALL SELECT 'stg_encounters', count(*) FROM encounters
UNION ALL SELECT 'stg_conditions', count(*) FROM conditions
UNION ALL SELECT 'stg_medications', count(*) FROM medications
