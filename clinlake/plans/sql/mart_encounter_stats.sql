SELECT e.patient_id, s.first_name, s.last_name, s.age_years, s.age_group, s.gender_display, s.city, s.state,
  CAST(count(*) AS BIGINT) AS total_encounters,
  CAST(count(*) FILTER (WHERE encounter_class = 'ambulatory') AS BIGINT) AS ambulatory_count,
  CAST(count(*) FILTER (WHERE encounter_class = 'emergency') AS BIGINT) AS emergency_count,
  CAST(count(*) FILTER (WHERE encounter_class = 'inpatient') AS BIGINT) AS inpatient_count,
  avg(duration_minutes) AS avg_duration_minutes,
  min(encounter_start) AS first_encounter, max(encounter_start) AS last_encounter
FROM cur_encounters e LEFT JOIN summary s ON e.patient_id = s.patient_id
GROUP BY e.patient_id, s.first_name, s.last_name, s.age_years, s.age_group, s.gender_display, s.city, s.state
