SELECT condition_code, CAST(count(*) AS BIGINT) AS descriptions, CAST(sum(n) AS BIGINT) AS "rows",
  list_sort(list(condition_description) FILTER (WHERE condition_description IS NOT NULL)) AS description_texts
FROM (SELECT condition_code, condition_description, count(*) AS n FROM cur_conditions
      WHERE condition_code IS NOT NULL GROUP BY 1, 2)
GROUP BY condition_code HAVING count(*) > 1
