SELECT patient_id, CAST(row_number() OVER w AS BIGINT) AS version, first_name, last_name, birth_date, gender, city, state, postal_code,
  _loaded_at AS valid_from, lead(_loaded_at) OVER w AS valid_to
FROM (
  SELECT *, row(first_name, last_name, birth_date, gender, city, state, postal_code) AS record,
    lag(record) OVER (PARTITION BY patient_id ORDER BY _loaded_at) AS earlier,
    row_number() OVER (PARTITION BY patient_id ORDER BY _loaded_at) AS load
  FROM (SELECT DISTINCT ON (patient_id, _loaded_at) * FROM patients WHERE patient_id IS NOT NULL))
WHERE load = 1 OR record IS DISTINCT FROM earlier
WINDOW w AS (PARTITION BY patient_id ORDER BY _loaded_at)
