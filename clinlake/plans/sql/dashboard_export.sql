SELECT 'population_kpis' AS dataset, CAST((SELECT count(*) FROM (SELECT CAST((SELECT count(*) FROM cur_patients) AS BIGINT) AS total_patients,
  CAST(count(*) AS BIGINT) AS total_encounters,
  CASE WHEN count(duration_minutes) > 0 THEN
    sign(sum(duration_minutes)) * CAST((abs(sum(duration_minutes)) * 200 + count(duration_minutes)) // (2 * count(duration_minutes)) AS DOUBLE) / 100 END AS avg_duration_minutes
FROM cur_encounters)) AS BIGINT) AS row_count
UNION ALL SELECT 'age_distribution', (SELECT count(*) FROM (SELECT age_group, CAST(count(*) AS BIGINT) AS patient_count,
  CAST((count(*) * 20000 + (SELECT count(*) FROM summary)) // (2 * (SELECT count(*) FROM summary)) AS DOUBLE) / 100 AS patient_pct
FROM summary GROUP BY age_group))
UNION ALL SELECT 'gender_distribution', (SELECT count(*) FROM (SELECT gender_display, CAST(count(*) AS BIGINT) AS patient_count,
  CAST((count(*) * 20000 + (SELECT count(*) FROM summary)) // (2 * (SELECT count(*) FROM summary)) AS DOUBLE) / 100 AS patient_pct
FROM summary GROUP BY gender_display))
UNION ALL SELECT 'high_risk_by_age', (SELECT count(*) FROM (SELECT age_group, CAST(count(*) AS BIGINT) AS patients,
  CAST(count(*) FILTER (WHERE risk_level = 'High') AS BIGINT) AS high_risk_patients,
  CAST((count(*) FILTER (WHERE risk_level = 'High') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS high_risk_pct
FROM risk GROUP BY age_group))
UNION ALL SELECT 'readmission_rate', (SELECT count(*) FROM (SELECT CAST(coalesce(sum(total_admissions), 0) AS BIGINT) AS total_admissions,
  CAST(coalesce(sum(readmission_count), 0) AS BIGINT) AS total_readmissions,
  CASE WHEN sum(total_admissions) > 0 THEN
    CAST((sum(readmission_count) * 20000 + sum(total_admissions)) // (2 * sum(total_admissions)) AS DOUBLE) / 100 END AS readmission_rate_pct
FROM risk))
UNION ALL SELECT 'risk_distribution', (SELECT count(*) FROM (SELECT risk_level, CAST(count(*) AS BIGINT) AS patient_count,
  CAST((count(*) * 20000 + (SELECT count(*) FROM risk)) // (2 * (SELECT count(*) FROM risk)) AS DOUBLE) / 100 AS patient_pct
FROM risk GROUP BY risk_level))
UNION ALL SELECT 'prescription_status', (SELECT count(*) FROM (SELECT status, CAST(count(*) AS BIGINT) AS prescriptions,
  CAST((count(*) * 20000 + (SELECT count(*) FROM cur_medications)) // (2 * (SELECT count(*) FROM cur_medications)) AS DOUBLE) / 100 AS prescription_pct
FROM cur_medications GROUP BY status))
UNION ALL SELECT 'top_conditions', (SELECT count(*) FROM (SELECT condition_code, condition_description, affected_patients, total_occurrences, prevalence_pct, prevalence_rank
FROM prevalence WHERE prevalence_rank <= 10 ORDER BY prevalence_rank))
UNION ALL SELECT 'top_medications', (SELECT count(*) FROM (SELECT * FROM med_cost WHERE prescription_rank <= 10 ORDER BY prescription_rank))
UNION ALL SELECT 'medication_adherence', (SELECT count(*) FROM (SELECT * FROM adherence_summary ORDER BY segment_type, adherence_pct DESC))
