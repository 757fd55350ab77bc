SELECT patient_id, CAST(count(*) AS BIGINT) AS encounter_rows FROM encounters e
WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id)
GROUP BY patient_id
