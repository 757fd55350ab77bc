SELECT 'detail' AS level, state, age_group, CAST(count(*) AS BIGINT) AS patient_count FROM summary GROUP BY state, age_group
UNION ALL SELECT 'state', state, NULL, count(*) FROM summary GROUP BY state
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM summary
