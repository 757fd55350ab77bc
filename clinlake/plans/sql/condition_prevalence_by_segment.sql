SELECT segment_type, segment_value, condition_code, affected_patients, segment_patients,
  CAST((affected_patients * 20000 + segment_patients) // (2 * segment_patients) AS DOUBLE) / 100 AS prevalence_pct
FROM (
  SELECT 'age_group' AS segment_type, s.age_group AS segment_value, c.condition_code,
    CAST(count(DISTINCT c.patient_id) AS BIGINT) AS affected_patients,
    CAST((SELECT count(*) FROM summary q WHERE q.age_group = s.age_group) AS BIGINT) AS segment_patients
  FROM cur_conditions c JOIN summary s ON c.patient_id = s.patient_id WHERE c.condition_code IS NOT NULL
  GROUP BY s.age_group, c.condition_code
  UNION ALL
  SELECT 'gender', s.gender_display, c.condition_code, count(DISTINCT c.patient_id),
    (SELECT count(*) FROM summary q WHERE q.gender_display = s.gender_display)
  FROM cur_conditions c JOIN summary s ON c.patient_id = s.patient_id WHERE c.condition_code IS NOT NULL
  GROUP BY s.gender_display, c.condition_code)
