SELECT a.condition_code AS code_a, b.condition_code AS code_b,
  CAST(count(*) AS BIGINT) AS patients_both,
  CAST((SELECT count(DISTINCT patient_id) FROM cur_conditions x WHERE x.condition_code = a.condition_code) AS BIGINT) AS patients_a,
  CAST((SELECT count(DISTINCT patient_id) FROM cur_conditions x WHERE x.condition_code = b.condition_code) AS BIGINT) AS patients_b,
  count(*) / ((SELECT count(DISTINCT patient_id) FROM cur_conditions x WHERE x.condition_code = a.condition_code)
    + (SELECT count(DISTINCT patient_id) FROM cur_conditions x WHERE x.condition_code = b.condition_code) - count(*)) AS jaccard
FROM (SELECT DISTINCT patient_id, condition_code FROM cur_conditions WHERE patient_id IS NOT NULL AND condition_code IS NOT NULL) a
JOIN (SELECT DISTINCT patient_id, condition_code FROM cur_conditions WHERE patient_id IS NOT NULL AND condition_code IS NOT NULL) b
  ON a.patient_id = b.patient_id AND a.condition_code < b.condition_code
GROUP BY a.condition_code, b.condition_code HAVING count(*) >= 2
