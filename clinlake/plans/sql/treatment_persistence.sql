WITH fills AS (
  SELECT m.patient_id, m.medication_code, date_diff('day', DATE '1970-01-01', d.day) AS day, d.dispense_id, CAST(d.days_supply AS BIGINT) AS supply
  FROM (
    SELECT *, row_number() OVER (PARTITION BY dispense_id ORDER BY _loaded_at DESC) AS rn,
      CASE WHEN regexp_full_match(dispensed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
        THEN CAST(try_cast(regexp_replace(replace(dispensed_on, 'T', ' '), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS DATE) END AS day
    FROM medication_dispenses WHERE dispense_id IS NOT NULL) d
  JOIN cur_medications m ON d.medication_id = m.medication_id
  WHERE d.rn = 1 AND d.status = 'completed' AND d.day IS NOT NULL AND m.patient_id IS NOT NULL AND m.medication_code IS NOT NULL
    AND regexp_full_match(d.days_supply, '[0-9]+') AND try_cast(d.days_supply AS BIGINT) BETWEEN 1 AND 365),
-- The day on which all supply so far is used up, had there been no end before.
used AS (
  SELECT *, upto + max(day - (upto - supply)) OVER (PARTITION BY patient_id, medication_code ORDER BY day, dispense_id) AS used_up
  FROM (SELECT *, sum(supply) OVER (PARTITION BY patient_id, medication_code ORDER BY day, dispense_id) AS upto FROM fills)),
ends AS (
  SELECT *, lead(day) OVER (PARTITION BY patient_id, medication_code ORDER BY day, dispense_id) AS next_day,
    min(day) OVER (PARTITION BY patient_id, medication_code) AS first_day FROM used),
treatments AS (
  SELECT medication_code AS m, min(used_up) - min(first_day) AS length,
    min(used_up) - 1 + 30 < date_diff('day', DATE '1970-01-01', DATE '2025-01-01') AS stopped
  FROM ends WHERE next_day IS NULL OR next_day > used_up - 1 + 30 GROUP BY patient_id, medication_code),
factors AS (
  SELECT m, length, 1 - count(*) FILTER (WHERE stopped) / (SELECT count(*) FROM treatments u WHERE u.m = t.m AND u.length >= t.length) AS factor
  FROM treatments t GROUP BY m, length)
SELECT m AS medication_code, CAST(after AS BIGINT) AS day, count(*) AS patients, count(*) FILTER (WHERE length > after) AS longer,
  coalesce((SELECT product(factor) FROM factors f WHERE f.m = x.m AND f.length <= x.after), 1) AS persistent_share
FROM (SELECT m, length, unnest([30, 90, 180, 365]) AS after FROM treatments) x
GROUP BY m, after
