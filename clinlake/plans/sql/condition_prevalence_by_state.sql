SELECT state, condition_code, affected_patients, state_patients,
  CAST((affected_patients * 20000 + state_patients) // (2 * state_patients) AS DOUBLE) / 100 AS prevalence_pct,
  CAST(rank() OVER (PARTITION BY state ORDER BY affected_patients DESC) AS BIGINT) AS state_rank
FROM (
  SELECT p.state, c.condition_code, CAST(count(DISTINCT c.patient_id) AS BIGINT) AS affected_patients,
    CAST((SELECT count(*) FROM cur_patients q WHERE q.state IS NOT DISTINCT FROM p.state) AS BIGINT) AS state_patients
  FROM cur_conditions c JOIN cur_patients p ON c.patient_id = p.patient_id
  WHERE c.condition_code IS NOT NULL
  GROUP BY p.state, c.condition_code)
