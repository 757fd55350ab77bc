SELECT risk_level, CAST(count(*) AS BIGINT) AS patient_count,
  CAST((count(*) * 20000 + (SELECT count(*) FROM risk)) // (2 * (SELECT count(*) FROM risk)) AS DOUBLE) / 100 AS patient_pct
FROM risk GROUP BY risk_level
