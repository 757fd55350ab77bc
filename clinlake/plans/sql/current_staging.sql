WITH
stg_patients AS (
  SELECT patient_id, first_name, last_name,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')
      THEN try_cast(CASE length(birth_date) WHEN 4 THEN birth_date || '-01-01'
                    WHEN 7 THEN birth_date || '-01' ELSE birth_date END AS DATE) END AS birth_date,
    gender, city, state, postal_code, _loaded_at,
    patient_id IS NOT NULL AND row_number() OVER (PARTITION BY patient_id ORDER BY _loaded_at DESC,
      first_name NULLS FIRST, last_name NULLS FIRST, birth_date NULLS FIRST, gender NULLS FIRST,
      city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST) = 1 AS _cur
  FROM patients),
stg_patients_typed AS (
  SELECT patient_id, first_name, last_name, birth_date, gender, city, state, postal_code,
    CAST(2025 - year(birth_date) AS BIGINT) AS age_years, _loaded_at, _cur
  FROM stg_patients),
enc_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match("start", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN try_cast(regexp_replace(replace("start", 'T', ' '), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS s_ts,
    CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN try_cast(regexp_replace(replace("end", 'T', ' '), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS e_ts,
    encounter_id IS NOT NULL AND row_number() OVER (PARTITION BY encounter_id ORDER BY _loaded_at DESC,
      patient_id NULLS FIRST, "start" NULLS FIRST, "end" NULLS FIRST, status NULLS FIRST,
      class NULLS FIRST, "type" NULLS FIRST) = 1 AS _cur
  FROM encounters),
stg_encounters AS (
  SELECT encounter_id, patient_id, s_ts AS encounter_start, e_ts AS encounter_end,
    CAST(date_diff('day', CAST(s_ts AS DATE), CAST(e_ts AS DATE)) * 1440
         + (hour(e_ts) - hour(s_ts)) * 60 + (minute(e_ts) - minute(s_ts)) AS BIGINT) AS duration_minutes,
    status, class AS encounter_class, "type" AS encounter_type, _loaded_at, _cur
  FROM enc_parsed),
stg_conditions AS (
  SELECT condition_id, patient_id, encounter_id, code AS condition_code,
    description AS condition_description,
    CASE WHEN regexp_full_match(onset_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN try_cast(regexp_replace(replace(onset_date, 'T', ' '), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS onset_date,
    CASE WHEN regexp_full_match(recorded_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN try_cast(regexp_replace(replace(recorded_date, 'T', ' '), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS recorded_date,
    _loaded_at,
    condition_id IS NOT NULL AND row_number() OVER (PARTITION BY condition_id ORDER BY _loaded_at DESC,
      patient_id NULLS FIRST, encounter_id NULLS FIRST, code NULLS FIRST, description NULLS FIRST,
      onset_date NULLS FIRST, recorded_date NULLS FIRST) = 1 AS _cur
  FROM conditions),
stg_medications AS (
  SELECT medication_id, patient_id, encounter_id, medication_code, medication_name,
    CASE WHEN regexp_full_match(authored_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN try_cast(regexp_replace(replace(authored_on, 'T', ' '), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS authored_on,
    status, coalesce(status = 'active', false) AS is_active, _loaded_at,
    medication_id IS NOT NULL AND row_number() OVER (PARTITION BY medication_id ORDER BY _loaded_at DESC,
      patient_id NULLS FIRST, encounter_id NULLS FIRST, medication_code NULLS FIRST,
      medication_name NULLS FIRST, authored_on NULLS FIRST, status NULLS FIRST) = 1 AS _cur
  FROM medications),
cur_patients AS (
  SELECT * EXCLUDE (_cur) FROM stg_patients_typed WHERE _cur),
cur_encounters AS (
  SELECT * EXCLUDE (_cur) FROM stg_encounters WHERE _cur),
cur_conditions AS (
  SELECT * EXCLUDE (_cur) FROM stg_conditions WHERE _cur),
cur_medications AS (
  SELECT * EXCLUDE (_cur) FROM stg_medications WHERE _cur),
summary AS (
  SELECT patient_id, first_name, last_name, birth_date, gender, city, state, postal_code, age_years,
    CASE WHEN age_years < 18 THEN '0-17' WHEN age_years < 35 THEN '18-34'
         WHEN age_years < 50 THEN '35-49' WHEN age_years < 65 THEN '50-64' ELSE '65+' END AS age_group,
    CASE WHEN gender = 'male' THEN 'Male' WHEN gender = 'female' THEN 'Female' ELSE 'Other' END AS gender_display,
    _loaded_at
  FROM cur_patients),
stays AS (
  SELECT encounter_id, patient_id, encounter_start, encounter_end,
    lead(encounter_start) OVER (PARTITION BY patient_id ORDER BY encounter_start, encounter_id) AS next_admission,
    lead(encounter_id) OVER (PARTITION BY patient_id ORDER BY encounter_start, encounter_id) AS next_encounter_id
  FROM cur_encounters
  WHERE encounter_class IN ('IMP', 'inpatient') AND patient_id IS NOT NULL AND encounter_start IS NOT NULL),
windows AS (
  SELECT encounter_id, patient_id, encounter_start, encounter_end, next_admission,
    CAST(date_diff('day', CAST(encounter_end AS DATE), CAST(next_admission AS DATE)) AS BIGINT) AS days_to_readmission,
    coalesce(next_admission >= encounter_end
             AND date_diff('day', CAST(encounter_end AS DATE), CAST(next_admission AS DATE)) <= 30, false) AS is_readmitted,
    next_encounter_id
  FROM stays),
adherence AS (
  SELECT patient_id, CAST(count(*) AS BIGINT) AS total_prescriptions,
    CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_prescriptions,
    CAST(count(DISTINCT medication_code) AS BIGINT) AS unique_medications,
    CAST((count(*) FILTER (WHERE is_active) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS active_rate_pct,
    count(*) FILTER (WHERE is_active) * 100 >= 80 * count(*) AS is_adherent
  FROM cur_medications WHERE patient_id IS NOT NULL GROUP BY patient_id),
risk AS (
  SELECT s.patient_id, s.first_name, s.last_name, s.age_years, s.age_group, s.gender_display, s.state,
    CAST(coalesce(w.r, 0) AS BIGINT) AS readmission_count,
    CASE WHEN coalesce(w.n, 0) = 0 THEN 0.0
         ELSE CAST((w.r * 20000 + w.n) // (2 * w.n) AS DOUBLE) / 100 END AS readmission_rate_pct,
    CASE WHEN coalesce(w.r, 0) >= 1 THEN 'High' ELSE 'Low' END AS risk_level,
    CAST(coalesce(w.n, 0) AS BIGINT) AS total_admissions
  FROM summary s LEFT JOIN (
    SELECT patient_id, count(*) AS n, count(*) FILTER (WHERE is_readmitted) AS r
    FROM windows GROUP BY patient_id) w ON s.patient_id = w.patient_id),
prevalence AS (
  SELECT condition_code, condition_description,
    CAST(count(DISTINCT patient_id) AS BIGINT) AS affected_patients,
    CAST(count(*) AS BIGINT) AS total_occurrences,
    CAST((SELECT count(*) FROM cur_patients) AS BIGINT) AS total_patients,
    CASE WHEN (SELECT count(*) FROM cur_patients) > 0 THEN
      CAST((count(DISTINCT patient_id) * 20000 + (SELECT count(*) FROM cur_patients))
           // (2 * (SELECT count(*) FROM cur_patients)) AS DOUBLE) / 100 END AS prevalence_pct,
    min(onset_date) AS first_seen, max(onset_date) AS last_seen,
    CAST(rank() OVER (ORDER BY count(DISTINCT patient_id) DESC) AS BIGINT) AS prevalence_rank
  FROM cur_conditions GROUP BY condition_code, condition_description),
med_cost AS (
  SELECT medication_name, medication_code, CAST(count(*) AS BIGINT) AS total_prescriptions,
    CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS total_active,
    CAST(count(DISTINCT patient_id) AS BIGINT) AS patients_prescribed,
    CAST((count(*) FILTER (WHERE is_active) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS active_rate_pct,
    CAST(rank() OVER (ORDER BY count(*) DESC) AS BIGINT) AS prescription_rank
  FROM cur_medications WHERE medication_name IS NOT NULL OR medication_code IS NOT NULL
  GROUP BY medication_name, medication_code),
adh_joined AS (
  SELECT a.*, s.age_group, s.gender_display FROM adherence a JOIN summary s ON a.patient_id = s.patient_id),
adh_segments AS (
  SELECT 'age_group' AS segment_type, age_group AS segment_value, count(*) AS n,
    count(*) FILTER (WHERE is_adherent) AS a, sum(CAST(round(active_rate_pct * 100) AS BIGINT)) AS k,
    sum(unique_medications) AS u
  FROM adh_joined GROUP BY age_group
  UNION ALL
  SELECT 'gender', gender_display, count(*), count(*) FILTER (WHERE is_adherent),
    sum(CAST(round(active_rate_pct * 100) AS BIGINT)), sum(unique_medications)
  FROM adh_joined GROUP BY gender_display),
adherence_summary AS (
  SELECT segment_type, segment_value, CAST(n AS BIGINT) AS patients_in_group,
    CAST(a AS BIGINT) AS adherent_count,
    CAST((a * 20000 + n) // (2 * n) AS DOUBLE) / 100 AS adherence_pct,
    CAST((k * 2 + n) // (2 * n) AS DOUBLE) / 100 AS avg_active_rate_pct,
    CAST((u * 200 + n) // (2 * n) AS DOUBLE) / 100 AS avg_unique_medications
  FROM adh_segments)
