SELECT 'mart_patient_summary' AS table_name, CAST((SELECT count(*) FROM summary) AS BIGINT) AS row_count
UNION ALL SELECT 'mart_encounter_stats', (SELECT count(*) FROM (SELECT e.patient_id, s.first_name, s.last_name, s.age_years, s.age_group, s.gender_display, s.city, s.state,
  CAST(count(*) AS BIGINT) AS total_encounters,
  CAST(count(*) FILTER (WHERE encounter_class = 'ambulatory') AS BIGINT) AS ambulatory_count,
  CAST(count(*) FILTER (WHERE encounter_class = 'emergency') AS BIGINT) AS emergency_count,
  CAST(count(*) FILTER (WHERE encounter_class = 'inpatient') AS BIGINT) AS inpatient_count,
  avg(duration_minutes) AS avg_duration_minutes,
  min(encounter_start) AS first_encounter, max(encounter_start) AS last_encounter
FROM cur_encounters e LEFT JOIN summary s ON e.patient_id = s.patient_id
GROUP BY e.patient_id, s.first_name, s.last_name, s.age_years, s.age_group, s.gender_display, s.city, s.state))
UNION ALL SELECT 'mart_condition_prevalence', (SELECT count(*) FROM prevalence)
UNION ALL SELECT 'int_readmission_windows', (SELECT count(*) FROM windows)
UNION ALL SELECT 'int_medication_adherence', (SELECT count(*) FROM adherence)
UNION ALL SELECT 'mart_readmission_risk', (SELECT count(*) FROM risk)
UNION ALL SELECT 'mart_adherence_summary', (SELECT count(*) FROM adherence_summary)
UNION ALL SELECT 'mart_medication_cost', (SELECT count(*) FROM med_cost)
UNION ALL SELECT 'mart_encounter_analysis', (SELECT count(*) FROM (SELECT encounter_class, CAST(count(*) AS BIGINT) AS total_encounters,
  CAST(count(DISTINCT patient_id) AS BIGINT) AS unique_patients,
  CASE WHEN count(duration_minutes) > 0 THEN
    sign(sum(duration_minutes)) * CAST((abs(sum(duration_minutes)) * 200 + count(duration_minutes)) // (2 * count(duration_minutes)) AS DOUBLE) / 100 END AS avg_duration_minutes,
  CAST((count(*) * 20000 + (SELECT count(*) FROM cur_encounters)) // (2 * (SELECT count(*) FROM cur_encounters)) AS DOUBLE) / 100 AS encounter_pct
FROM cur_encounters GROUP BY encounter_class))
