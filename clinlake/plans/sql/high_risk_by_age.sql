SELECT age_group, CAST(count(*) AS BIGINT) AS patients,
  CAST(count(*) FILTER (WHERE risk_level = 'High') AS BIGINT) AS high_risk_patients,
  CAST((count(*) FILTER (WHERE risk_level = 'High') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS high_risk_pct
FROM risk GROUP BY age_group
