SELECT * EXCLUDE (_cur) FROM stg_patients_typed
