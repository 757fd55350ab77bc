SELECT CAST(bucket_order AS BIGINT) AS bucket_order, days_bucket, CAST(n AS BIGINT) AS stays,
  CAST((n * 20000 + t) // (2 * t) AS DOUBLE) / 100 AS stay_pct,
  CAST((c * 20000 + t) // (2 * t) AS DOUBLE) / 100 AS cumulative_pct
FROM (
  SELECT bucket_order, days_bucket, n, sum(n) OVER () AS t,
    sum(n) OVER (ORDER BY bucket_order ROWS UNBOUNDED PRECEDING) AS c
  FROM (
    SELECT CASE WHEN days_to_readmission <= 7 THEN 0 WHEN days_to_readmission <= 14 THEN 1
                WHEN days_to_readmission <= 30 THEN 2 WHEN days_to_readmission <= 60 THEN 3
                WHEN days_to_readmission <= 90 THEN 4 ELSE 5 END AS bucket_order,
           CASE WHEN days_to_readmission <= 7 THEN '0-7' WHEN days_to_readmission <= 14 THEN '8-14'
                WHEN days_to_readmission <= 30 THEN '15-30' WHEN days_to_readmission <= 60 THEN '31-60'
                WHEN days_to_readmission <= 90 THEN '61-90' ELSE '91+' END AS days_bucket,
           count(*) AS n
    FROM windows WHERE days_to_readmission IS NOT NULL AND next_admission >= encounter_end
    GROUP BY 1, 2))
