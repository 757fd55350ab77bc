SELECT patient_id,
  CAST(row_number() OVER (PARTITION BY patient_id ORDER BY event_time NULLS LAST, event_kind, event_id) AS BIGINT) AS seq,
  event_kind, event_id, event_time, code, label
FROM (
  SELECT patient_id, 'encounter' AS event_kind, encounter_id AS event_id, encounter_start AS event_time, encounter_class AS code, encounter_type AS label FROM cur_encounters
  UNION ALL SELECT patient_id, 'condition', condition_id, onset_date, condition_code, condition_description FROM cur_conditions
  UNION ALL SELECT patient_id, 'medication', medication_id, authored_on, medication_code, medication_name FROM cur_medications)
WHERE patient_id IS NOT NULL
