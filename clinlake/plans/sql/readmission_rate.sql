SELECT CAST(coalesce(sum(total_admissions), 0) AS BIGINT) AS total_admissions,
  CAST(coalesce(sum(readmission_count), 0) AS BIGINT) AS total_readmissions,
  CASE WHEN sum(total_admissions) > 0 THEN
    CAST((sum(readmission_count) * 20000 + sum(total_admissions)) // (2 * sum(total_admissions)) AS DOUBLE) / 100 END AS readmission_rate_pct
FROM risk
