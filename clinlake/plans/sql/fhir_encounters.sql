SELECT nullif(json_extract_string(e, '$.resource.id'), '') AS encounter_id, nullif(string_split(json_extract_string(e, '$.resource.subject.reference'), ':')[-1], '') AS patient_id,
  nullif(json_extract_string(e, '$.resource.period.start'), '') AS "start", nullif(json_extract_string(e, '$.resource.period.end'), '') AS "end", nullif(json_extract_string(e, '$.resource.status'), '') AS status,
  nullif(json_extract_string(e, '$.resource.class.code'), '') AS class, nullif(json_extract_string(e, '$.resource.type[0].text'), '') AS "type"
FROM (SELECT file_name, received_at,
    unnest(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END) AS e,
    generate_subscripts(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END, 1) - 1 AS entry_index
  FROM (SELECT file_name, received_at, content FROM fhir_bundles
  WHERE suffix(file_name, '.json') AND NOT contains(file_name, '/') AND content <> ''
    AND coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false))) WHERE json_extract_string(e, '$.resource.resourceType') = 'Encounter'
