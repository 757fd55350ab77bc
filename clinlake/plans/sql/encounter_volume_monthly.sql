SELECT CAST(date_trunc('month', encounter_start) AS DATE) AS month, encounter_class,
  CAST(count(*) AS BIGINT) AS encounters, CAST(count(DISTINCT patient_id) AS BIGINT) AS unique_patients,
  CASE WHEN count(duration_minutes) > 0 THEN
    sign(sum(duration_minutes)) * CAST((abs(sum(duration_minutes)) * 200 + count(duration_minutes)) // (2 * count(duration_minutes)) AS DOUBLE) / 100 END AS avg_duration_minutes
FROM cur_encounters WHERE encounter_start IS NOT NULL GROUP BY 1, 2
