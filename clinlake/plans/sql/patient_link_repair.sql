WITH link_facts AS (
  SELECT table_name, record_id, patient_id, visit,
    CASE WHEN patient_id IN (SELECT patient_id FROM cur_patients) THEN patient_id
      WHEN regexp_extract(patient_id, '[^/]*$') IN (SELECT patient_id FROM cur_patients) THEN regexp_extract(patient_id, '[^/]*$') END AS named
  FROM (
    SELECT 'encounters' AS table_name, encounter_id AS record_id, patient_id, encounter_id AS visit FROM cur_encounters
    UNION ALL SELECT 'conditions', condition_id, patient_id, encounter_id FROM cur_conditions
    UNION ALL SELECT 'medications', medication_id, patient_id, encounter_id FROM cur_medications))
SELECT f.table_name, f.record_id, f.patient_id,
  CASE WHEN f.named IS NOT NULL THEN 'reference' WHEN f.patient_id IS NULL AND v.visit IS NOT NULL THEN 'visit' ELSE 'none' END AS rule,
  CASE rule WHEN 'reference' THEN f.named WHEN 'visit' THEN v.named END AS repaired_id
FROM link_facts f
LEFT JOIN (SELECT visit, min(named) AS named FROM link_facts WHERE named IS NOT NULL AND visit IS NOT NULL
  GROUP BY visit HAVING count(DISTINCT named) = 1) v ON f.visit = v.visit
WHERE f.patient_id IS NULL OR f.patient_id NOT IN (SELECT patient_id FROM cur_patients)
