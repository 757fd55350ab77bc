SELECT condition_code, condition_description, affected_patients, total_occurrences, prevalence_pct, prevalence_rank
FROM prevalence WHERE prevalence_rank <= 10 ORDER BY prevalence_rank
