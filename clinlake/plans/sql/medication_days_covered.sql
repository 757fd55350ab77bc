-- Each supply gets its own start and end; its days up to 31 December are added up.
SELECT patient_id, medication_code, year, CAST(count(*) AS BIGINT) AS fills,
  date_diff('day', min(day), max(next_year)) AS period_days,
  CAST(sum(greatest(0, least(ends, date_diff('day', DATE '1970-01-01', next_year)) - (ends - supply))) AS BIGINT) AS covered_days,
  CAST((covered_days * 20000 + period_days) // (2 * period_days) AS DOUBLE) / 100 AS pdc_pct,
  covered_days * 100 >= 80 * period_days AS is_adherent
FROM (
  SELECT *, upto + max(date_diff('day', DATE '1970-01-01', day) - (upto - supply)) OVER (PARTITION BY patient_id, medication_code, year ORDER BY day, dispense_id) AS ends
  FROM (
    SELECT *, sum(supply) OVER (PARTITION BY patient_id, medication_code, year ORDER BY day, dispense_id) AS upto
    FROM (
      SELECT d.dispense_id, m.patient_id, m.medication_code, CAST(year(d.day) AS BIGINT) AS year, d.day,
        make_date(year(d.day) + 1, 1, 1) AS next_year, try_cast(d.days_supply AS BIGINT) AS supply
      FROM (
        SELECT *, row_number() OVER (PARTITION BY dispense_id ORDER BY _loaded_at DESC) AS rn,
          CASE WHEN regexp_full_match(dispensed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN CAST(try_cast(regexp_replace(replace(dispensed_on, 'T', ' '), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS DATE) END AS day
        FROM medication_dispenses WHERE dispense_id IS NOT NULL) d
      JOIN cur_medications m ON d.medication_id = m.medication_id
      WHERE d.rn = 1 AND d.status = 'completed' AND d.day IS NOT NULL AND m.patient_id IS NOT NULL AND m.medication_code IS NOT NULL
        AND regexp_full_match(d.days_supply, '[0-9]+') AND try_cast(d.days_supply AS BIGINT) BETWEEN 1 AND 365)))
GROUP BY patient_id, medication_code, year
