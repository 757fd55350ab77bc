SELECT gender, CAST(count(*) AS BIGINT) AS row_count FROM patients
WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female', 'other', 'unknown') GROUP BY gender
