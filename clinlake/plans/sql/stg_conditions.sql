SELECT * EXCLUDE (_cur) FROM stg_conditions
