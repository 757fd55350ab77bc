SELECT encounter_id, patient_id,
  first_value(encounter_id) OVER (PARTITION BY patient_id, ep ORDER BY encounter_start, encounter_id) AS episode_id,
  CAST(row_number() OVER (PARTITION BY patient_id, ep ORDER BY encounter_start, encounter_id) AS BIGINT) AS episode_seq,
  CAST(count(*) OVER (PARTITION BY patient_id, ep) AS BIGINT) AS episode_stays
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY patient_id ORDER BY encounter_start, encounter_id
                             ROWS UNBOUNDED PRECEDING) AS ep
  FROM (
    SELECT *, CASE WHEN coalesce(lag(is_readmitted) OVER (PARTITION BY patient_id
                ORDER BY encounter_start, encounter_id), false) THEN 0 ELSE 1 END AS opens
    FROM windows))
