SELECT encounter_id, patient_id, encounter_start, encounter_end, next_admission, days_to_readmission, is_readmitted FROM windows
