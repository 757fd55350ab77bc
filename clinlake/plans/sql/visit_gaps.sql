SELECT patient_id, CAST(count(*) AS BIGINT) AS visits,
  avg(gap) AS mean_gap_days, max(gap) AS max_gap_days
FROM (
  SELECT patient_id,
    (epoch_us(lead(encounter_start) OVER (PARTITION BY patient_id ORDER BY encounter_start, encounter_id)) - epoch_us(encounter_start)) / 86400e6 AS gap
  FROM cur_encounters WHERE patient_id IS NOT NULL AND encounter_start IS NOT NULL)
GROUP BY patient_id HAVING count(*) >= 2
