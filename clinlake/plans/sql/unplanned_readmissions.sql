SELECT w.encounter_id, w.patient_id,
  CASE WHEN w.encounter_end IS NULL THEN 'open' WHEN d.discharge_disposition = 'exp' THEN 'died'
    WHEN d.discharge_disposition = 'other-hcf' THEN 'transferred' WHEN d.discharge_disposition = 'aadvice' THEN 'against_advice' END AS exclusion,
  w.next_encounter_id,
  CASE WHEN exclusion IS NOT NULL THEN NULL WHEN NOT w.is_readmitted THEN 'none' WHEN n.planned_admission = 'true' THEN 'planned' ELSE 'unplanned' END AS outcome
FROM windows w
LEFT JOIN (SELECT * FROM encounter_discharges WHERE encounter_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY _loaded_at DESC) = 1) d ON d.encounter_id = w.encounter_id
LEFT JOIN (SELECT * FROM encounter_discharges WHERE encounter_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY _loaded_at DESC) = 1) n ON n.encounter_id = w.next_encounter_id
