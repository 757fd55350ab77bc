SELECT t.table_name, CAST((SELECT count(*) FROM (SELECT file_name,
  CAST(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_array_length(content, '$.entry') ELSE 0 END AS BIGINT) AS entries,
  received_at
FROM (SELECT file_name, received_at, content FROM fhir_bundles
  WHERE suffix(file_name, '.json') AND NOT contains(file_name, '/') AND content <> ''
    AND coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false)))) AS BIGINT) AS files_read, t.rows_written
FROM (
  SELECT 'patients' AS table_name, CAST((SELECT count(*) FROM (SELECT patient_id, first_name, last_name, birth_date, gender, city, state, postal_code FROM (
  SELECT nullif(json_extract_string(e, '$.resource.id'), '') AS patient_id,
    nullif(array_to_string(CAST(json_extract(e, '$.resource.name[0].given') AS VARCHAR[]), ' '), '') AS first_name,
    nullif(json_extract_string(e, '$.resource.name[0].family'), '') AS last_name, nullif(json_extract_string(e, '$.resource.birthDate'), '') AS birth_date, nullif(json_extract_string(e, '$.resource.gender'), '') AS gender,
    nullif(json_extract_string(e, '$.resource.address[0].city'), '') AS city, nullif(json_extract_string(e, '$.resource.address[0].state'), '') AS state,
    nullif(json_extract_string(e, '$.resource.address[0].postalCode'), '') AS postal_code,
    row_number() OVER (PARTITION BY file_name ORDER BY entry_index) AS k
  FROM (SELECT file_name, received_at,
    unnest(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END) AS e,
    generate_subscripts(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END, 1) - 1 AS entry_index
  FROM (SELECT file_name, received_at, content FROM fhir_bundles
  WHERE suffix(file_name, '.json') AND NOT contains(file_name, '/') AND content <> ''
    AND coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false))) WHERE json_extract_string(e, '$.resource.resourceType') = 'Patient') WHERE k = 1)) AS BIGINT) AS rows_written
  UNION ALL SELECT 'encounters', (SELECT count(*) FROM (SELECT nullif(json_extract_string(e, '$.resource.id'), '') AS encounter_id, nullif(string_split(json_extract_string(e, '$.resource.subject.reference'), ':')[-1], '') AS patient_id,
  nullif(json_extract_string(e, '$.resource.period.start'), '') AS "start", nullif(json_extract_string(e, '$.resource.period.end'), '') AS "end", nullif(json_extract_string(e, '$.resource.status'), '') AS status,
  nullif(json_extract_string(e, '$.resource.class.code'), '') AS class, nullif(json_extract_string(e, '$.resource.type[0].text'), '') AS "type"
FROM (SELECT file_name, received_at,
    unnest(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END) AS e,
    generate_subscripts(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END, 1) - 1 AS entry_index
  FROM (SELECT file_name, received_at, content FROM fhir_bundles
  WHERE suffix(file_name, '.json') AND NOT contains(file_name, '/') AND content <> ''
    AND coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false))) WHERE json_extract_string(e, '$.resource.resourceType') = 'Encounter'))
  UNION ALL SELECT 'conditions', (SELECT count(*) FROM (SELECT nullif(json_extract_string(e, '$.resource.id'), '') AS condition_id, nullif(string_split(json_extract_string(e, '$.resource.subject.reference'), ':')[-1], '') AS patient_id,
  nullif(string_split(json_extract_string(e, '$.resource.encounter.reference'), ':')[-1], '') AS encounter_id, nullif(json_extract_string(e, '$.resource.code.coding[0].code'), '') AS code,
  nullif(json_extract_string(e, '$.resource.code.coding[0].display'), '') AS description, nullif(json_extract_string(e, '$.resource.onsetDateTime'), '') AS onset_date,
  nullif(json_extract_string(e, '$.resource.recordedDate'), '') AS recorded_date
FROM (SELECT file_name, received_at,
    unnest(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END) AS e,
    generate_subscripts(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END, 1) - 1 AS entry_index
  FROM (SELECT file_name, received_at, content FROM fhir_bundles
  WHERE suffix(file_name, '.json') AND NOT contains(file_name, '/') AND content <> ''
    AND coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false))) WHERE json_extract_string(e, '$.resource.resourceType') = 'Condition'))
  UNION ALL SELECT 'medications', (SELECT count(*) FROM (SELECT nullif(json_extract_string(e, '$.resource.id'), '') AS medication_id, nullif(string_split(json_extract_string(e, '$.resource.subject.reference'), ':')[-1], '') AS patient_id,
  nullif(string_split(json_extract_string(e, '$.resource.encounter.reference'), ':')[-1], '') AS encounter_id,
  nullif(json_extract_string(e, '$.resource.medicationCodeableConcept.coding[0].code'), '') AS medication_code,
  nullif(json_extract_string(e, '$.resource.medicationCodeableConcept.coding[0].display'), '') AS medication_name,
  nullif(json_extract_string(e, '$.resource.authoredOn'), '') AS authored_on, nullif(json_extract_string(e, '$.resource.status'), '') AS status
FROM (SELECT file_name, received_at,
    unnest(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END) AS e,
    generate_subscripts(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END, 1) - 1 AS entry_index
  FROM (SELECT file_name, received_at, content FROM fhir_bundles
  WHERE suffix(file_name, '.json') AND NOT contains(file_name, '/') AND content <> ''
    AND coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false))) WHERE json_extract_string(e, '$.resource.resourceType') = 'MedicationRequest'))) t
