SELECT patient_id, first_name, last_name, age_years, age_group, gender_display, state,
  readmission_count, readmission_rate_pct, risk_level
FROM risk WHERE readmission_count > 0 ORDER BY readmission_count DESC, patient_id LIMIT 20
