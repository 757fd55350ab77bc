WITH drugs AS (
  SELECT patient_id, medication_code, CAST(min(authored_on) AS DATE) AS day FROM cur_medications
  WHERE patient_id IS NOT NULL AND medication_code IS NOT NULL AND authored_on IS NOT NULL GROUP BY ALL),
found AS (
  SELECT patient_id, condition_code, CAST(min(onset_date) AS DATE) AS day FROM cur_conditions
  WHERE patient_id IS NOT NULL AND condition_code IS NOT NULL AND onset_date IS NOT NULL GROUP BY ALL),
reports AS (
  SELECT medication_code AS m, condition_code AS k FROM drugs JOIN found USING (patient_id)
  WHERE date_diff('day', drugs.day, found.day) BETWEEN 1 AND 90),
tables AS (
  SELECT m, k, count(*) AS a, (SELECT count(*) FROM reports r WHERE r.m = p.m) - count(*) AS b,
    (SELECT count(*) FROM reports r WHERE r.k = p.k) - count(*) AS c, (SELECT count(*) FROM reports) AS n
  FROM reports p GROUP BY m, k HAVING count(*) >= 3)
SELECT m AS medication_code, k AS condition_code, a AS reports, a + b AS drug_reports, a + c AS condition_reports,
  CASE WHEN c > 0 AND n > a + b THEN (a / (a + b)) / (c / (n - a - b)) END AS prr,
  -- Sum of (observed - expected)^2 / expected over the four cells.
  CASE WHEN n > a + b AND n > a + c THEN
    (a - (a + b) * (a + c) / n) ** 2 * (n / ((a + b) * (a + c)) + n / ((a + b) * (n - a - c))
      + n / ((n - a - b) * (a + c)) + n / ((n - a - b) * (n - a - c))) END AS chi_square
FROM tables
