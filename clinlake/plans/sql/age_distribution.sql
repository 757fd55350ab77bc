SELECT age_group, CAST(count(*) AS BIGINT) AS patient_count,
  CAST((count(*) * 20000 + (SELECT count(*) FROM summary)) // (2 * (SELECT count(*) FROM summary)) AS DOUBLE) / 100 AS patient_pct
FROM summary GROUP BY age_group
