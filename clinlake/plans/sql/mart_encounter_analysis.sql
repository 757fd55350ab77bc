SELECT encounter_class, CAST(count(*) AS BIGINT) AS total_encounters,
  CAST(count(DISTINCT patient_id) AS BIGINT) AS unique_patients,
  CASE WHEN count(duration_minutes) > 0 THEN
    sign(sum(duration_minutes)) * CAST((abs(sum(duration_minutes)) * 200 + count(duration_minutes)) // (2 * count(duration_minutes)) AS DOUBLE) / 100 END AS avg_duration_minutes,
  CAST((count(*) * 20000 + (SELECT count(*) FROM cur_encounters)) // (2 * (SELECT count(*) FROM cur_encounters)) AS DOUBLE) / 100 AS encounter_pct
FROM cur_encounters GROUP BY encounter_class
