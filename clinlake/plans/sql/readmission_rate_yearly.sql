SELECT CAST(year(encounter_start) AS BIGINT) AS year, CAST(count(*) AS BIGINT) AS stays,
  CAST(count(*) FILTER (WHERE is_readmitted) AS BIGINT) AS readmitted,
  CAST((count(*) FILTER (WHERE is_readmitted) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS readmission_rate_pct
FROM windows GROUP BY 1
