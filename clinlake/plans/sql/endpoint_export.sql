SELECT 'high_risk_patients' AS endpoint, CAST((SELECT count(*) FROM (SELECT patient_id, first_name, last_name, age_years, age_group, gender_display, state,
  readmission_count, readmission_rate_pct, risk_level
FROM risk WHERE readmission_count > 0 ORDER BY readmission_count DESC, patient_id LIMIT 20)) AS BIGINT) AS row_count
UNION ALL SELECT 'patient_demographics', (SELECT count(*) FROM (SELECT age_group, gender_display, CAST(count(*) AS BIGINT) AS patient_count
FROM summary GROUP BY age_group, gender_display ORDER BY age_group, gender_display))
UNION ALL SELECT 'patient_adherence', (SELECT count(*) FROM (SELECT segment_type, segment_value, patients_in_group, adherent_count, adherence_pct, avg_active_rate_pct
FROM adherence_summary ORDER BY segment_type, adherence_pct DESC))
UNION ALL SELECT 'top_conditions', (SELECT count(*) FROM (SELECT condition_code, condition_description, affected_patients, total_occurrences, prevalence_pct, prevalence_rank
FROM prevalence WHERE prevalence_rank <= 10 ORDER BY prevalence_rank))
UNION ALL SELECT 'all_conditions', (SELECT count(*) FROM (SELECT condition_code, condition_description, affected_patients, total_occurrences, total_patients, prevalence_pct, prevalence_rank
FROM prevalence ORDER BY prevalence_rank))
UNION ALL SELECT 'top_medications', (SELECT count(*) FROM (SELECT * FROM med_cost WHERE prescription_rank <= 10 ORDER BY prescription_rank))
UNION ALL SELECT 'medication_adherence', (SELECT count(*) FROM (SELECT * FROM adherence_summary ORDER BY segment_type, adherence_pct DESC))
UNION ALL SELECT 'all_medications', (SELECT count(*) FROM (SELECT * FROM med_cost ORDER BY prescription_rank))
