SELECT nullif(json_extract_string(e, '$.resource.id'), '') AS condition_id, nullif(string_split(json_extract_string(e, '$.resource.subject.reference'), ':')[-1], '') AS patient_id,
  nullif(string_split(json_extract_string(e, '$.resource.encounter.reference'), ':')[-1], '') AS encounter_id, nullif(json_extract_string(e, '$.resource.code.coding[0].code'), '') AS code,
  nullif(json_extract_string(e, '$.resource.code.coding[0].display'), '') AS description, nullif(json_extract_string(e, '$.resource.onsetDateTime'), '') AS onset_date,
  nullif(json_extract_string(e, '$.resource.recordedDate'), '') AS recorded_date
FROM (SELECT file_name, received_at,
    unnest(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END) AS e,
    generate_subscripts(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END, 1) - 1 AS entry_index
  FROM (SELECT file_name, received_at, content FROM fhir_bundles
  WHERE suffix(file_name, '.json') AND NOT contains(file_name, '/') AND content <> ''
    AND coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false))) WHERE json_extract_string(e, '$.resource.resourceType') = 'Condition'
