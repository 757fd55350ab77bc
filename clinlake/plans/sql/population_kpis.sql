SELECT CAST((SELECT count(*) FROM cur_patients) AS BIGINT) AS total_patients,
  CAST(count(*) AS BIGINT) AS total_encounters,
  CASE WHEN count(duration_minutes) > 0 THEN
    sign(sum(duration_minutes)) * CAST((abs(sum(duration_minutes)) * 200 + count(duration_minutes)) // (2 * count(duration_minutes)) AS DOUBLE) / 100 END AS avg_duration_minutes
FROM cur_encounters
