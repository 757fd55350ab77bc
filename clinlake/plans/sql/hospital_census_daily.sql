-- Beds taken are counted anew at every midnight and at every start: they never peak anywhere else.
WITH stays AS (
  SELECT encounter_start AS s, encounter_end AS e FROM cur_encounters
  WHERE encounter_class IN ('IMP', 'inpatient') AND encounter_start <= encounter_end),
days AS (
  SELECT CAST(unnest(generate_series((SELECT date_trunc('day', min(s)) FROM stays), (SELECT max(e) FROM stays), INTERVAL 1 DAY)) AS DATE) AS day),
moments AS (SELECT CAST(day AS TIMESTAMP) AS t FROM days UNION SELECT s FROM stays),
taken AS (SELECT t, count(s) AS beds FROM moments LEFT JOIN stays ON s <= t AND e > t GROUP BY t)
SELECT day,
  (SELECT count(*) FROM stays WHERE CAST(s AS DATE) = day) AS admissions,
  (SELECT count(*) FROM stays WHERE CAST(e AS DATE) = day) AS discharges,
  (SELECT count(*) FROM stays WHERE CAST(s AS DATE) <= day AND CAST(e AS DATE) > day) AS overnight,
  (SELECT max(beds) FROM taken WHERE CAST(t AS DATE) = day) AS peak
FROM days
