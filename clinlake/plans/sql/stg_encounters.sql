SELECT * EXCLUDE (_cur) FROM stg_encounters
