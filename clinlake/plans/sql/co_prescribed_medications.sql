SELECT * FROM (
  SELECT condition_code, medication_code, encounters,
    CAST(rank() OVER (PARTITION BY condition_code ORDER BY encounters DESC) AS BIGINT) AS drug_rank
  FROM (
    SELECT c.condition_code, m.medication_code, CAST(count(DISTINCT c.encounter_id) AS BIGINT) AS encounters
    FROM (SELECT DISTINCT encounter_id, condition_code FROM cur_conditions WHERE encounter_id IS NOT NULL AND condition_code IS NOT NULL) c
    JOIN (SELECT DISTINCT encounter_id, medication_code FROM cur_medications WHERE encounter_id IS NOT NULL AND medication_code IS NOT NULL) m
      ON c.encounter_id = m.encounter_id
    GROUP BY 1, 2)) WHERE drug_rank <= 5
