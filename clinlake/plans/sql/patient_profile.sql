SELECT s.patient_id, s.age_group, s.gender_display, s.state,
  CAST(coalesce(e.n, 0) AS BIGINT) AS total_encounters, e.f AS first_encounter, e.l AS last_encounter,
  CAST(coalesce(c.n, 0) AS BIGINT) AS conditions, a.active_rate_pct, a.is_adherent,
  r.readmission_count, r.risk_level
FROM summary s
LEFT JOIN (SELECT patient_id, count(*) AS n, min(encounter_start) AS f, max(encounter_start) AS l FROM cur_encounters GROUP BY 1) e ON s.patient_id = e.patient_id
LEFT JOIN (SELECT patient_id, count(DISTINCT condition_code) AS n FROM cur_conditions GROUP BY 1) c ON s.patient_id = c.patient_id
LEFT JOIN adherence a ON s.patient_id = a.patient_id
LEFT JOIN risk r ON s.patient_id = r.patient_id
