SELECT year, medication_code, prescriptions, patients, active,
  CAST((active * 20000 + prescriptions) // (2 * prescriptions) AS DOUBLE) / 100 AS active_rate_pct,
  CAST(rank() OVER (PARTITION BY year ORDER BY prescriptions DESC) AS BIGINT) AS year_rank
FROM (
  SELECT CAST(year(authored_on) AS BIGINT) AS year, medication_code, CAST(count(*) AS BIGINT) AS prescriptions,
    CAST(count(DISTINCT patient_id) AS BIGINT) AS patients,
    CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active
  FROM cur_medications WHERE medication_code IS NOT NULL AND authored_on IS NOT NULL GROUP BY 1, 2)
