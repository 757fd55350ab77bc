SELECT age_group, gender_display, CAST(count(*) AS BIGINT) AS patient_count
FROM summary GROUP BY age_group, gender_display ORDER BY age_group, gender_display
