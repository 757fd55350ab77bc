SELECT status, CAST(count(*) AS BIGINT) AS prescriptions,
  CAST((count(*) * 20000 + (SELECT count(*) FROM cur_medications)) // (2 * (SELECT count(*) FROM cur_medications)) AS DOUBLE) / 100 AS prescription_pct
FROM cur_medications GROUP BY status
