SELECT encounter_class, CAST(year(encounter_start) AS BIGINT) AS year, CAST(count(*) AS BIGINT) AS visits,
  CAST((sum(duration_minutes) * 200 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_duration_minutes,
  CAST(max(duration_minutes) AS BIGINT) AS max_duration_minutes,
  CAST(count(*) FILTER (WHERE duration_minutes > 10080) AS BIGINT) AS week_plus_visits
FROM cur_encounters WHERE duration_minutes >= 0
GROUP BY 1, 2
