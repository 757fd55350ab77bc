SELECT year, condition_code, new_patients,
  CAST(sum(new_patients) OVER (PARTITION BY condition_code ORDER BY year) AS BIGINT) AS cumulative_patients
FROM (
  SELECT CAST(year(f) AS BIGINT) AS year, condition_code, CAST(count(*) AS BIGINT) AS new_patients
  FROM (SELECT patient_id, condition_code, min(onset_date) AS f FROM cur_conditions
        WHERE patient_id IS NOT NULL AND condition_code IS NOT NULL AND onset_date IS NOT NULL
        GROUP BY 1, 2)
  GROUP BY 1, 2)
