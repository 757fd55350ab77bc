SELECT 'encounters' AS table_name, 'patient' AS link, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT patient_id) AS BIGINT) AS missing_ids
  FROM cur_encounters WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM cur_patients)
UNION ALL SELECT 'conditions', 'patient', count(*), count(DISTINCT patient_id)
  FROM cur_conditions WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM cur_patients)
UNION ALL SELECT 'medications', 'patient', count(*), count(DISTINCT patient_id)
  FROM cur_medications WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM cur_patients)
UNION ALL SELECT 'conditions', 'encounter', count(*), count(DISTINCT encounter_id)
  FROM cur_conditions WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM cur_encounters)
UNION ALL SELECT 'medications', 'encounter', count(*), count(DISTINCT encounter_id)
  FROM cur_medications WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM cur_encounters)
