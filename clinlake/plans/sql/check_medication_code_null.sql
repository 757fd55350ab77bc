SELECT CAST(count(*) FILTER (WHERE medication_code IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) AS BIGINT) AS total_rows,
  CASE WHEN count(*) > 0 THEN CAST((count(*) FILTER (WHERE medication_code IS NULL) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS null_pct
FROM medications
