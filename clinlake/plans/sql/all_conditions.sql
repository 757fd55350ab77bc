SELECT condition_code, condition_description, affected_patients, total_occurrences, total_patients, prevalence_pct, prevalence_rank
FROM prevalence ORDER BY prevalence_rank
