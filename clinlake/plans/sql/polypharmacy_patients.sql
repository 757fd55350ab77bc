SELECT s.patient_id, s.age_group, s.gender_display,
  CAST(count(DISTINCT m.medication_code) AS BIGINT) AS active_drugs, CAST(count(*) AS BIGINT) AS active_prescriptions
FROM cur_medications m JOIN summary s ON m.patient_id = s.patient_id
WHERE m.is_active GROUP BY s.patient_id, s.age_group, s.gender_display
HAVING count(DISTINCT m.medication_code) >= 5
