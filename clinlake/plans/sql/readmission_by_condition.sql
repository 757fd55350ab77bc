SELECT c.condition_code, CAST(count(*) AS BIGINT) AS patients, CAST(sum(w.n) AS BIGINT) AS stays,
  CAST(sum(w.r) AS BIGINT) AS readmitted,
  CAST((sum(w.r) * 20000 + sum(w.n)) // (2 * sum(w.n)) AS DOUBLE) / 100 AS readmission_rate_pct
FROM (SELECT DISTINCT patient_id, condition_code FROM cur_conditions WHERE patient_id IS NOT NULL AND condition_code IS NOT NULL) c
JOIN (SELECT patient_id, count(*) AS n, count(*) FILTER (WHERE is_readmitted) AS r FROM windows GROUP BY patient_id) w
  ON c.patient_id = w.patient_id
GROUP BY c.condition_code
