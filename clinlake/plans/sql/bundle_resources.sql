SELECT file_name, CAST(entry_index AS BIGINT) AS entry_index,
  json_extract_string(e, '$.resource.resourceType') AS resource_type,
  json_extract_string(e, '$.resource.id') AS resource_id
FROM (SELECT file_name, received_at,
    unnest(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END) AS e,
    generate_subscripts(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_extract(content, '$.entry[*]') ELSE [] END, 1) - 1 AS entry_index
  FROM (SELECT file_name, received_at, content FROM fhir_bundles
  WHERE suffix(file_name, '.json') AND NOT contains(file_name, '/') AND content <> ''
    AND coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false))) WHERE json_type(e, '$.resource') = 'OBJECT'
