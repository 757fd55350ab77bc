SELECT file_name,
  CAST(CASE WHEN json_type(content, '$.entry') = 'ARRAY' THEN json_array_length(content, '$.entry') ELSE 0 END AS BIGINT) AS entries,
  received_at
FROM (SELECT file_name, received_at, content FROM fhir_bundles
  WHERE suffix(file_name, '.json') AND NOT contains(file_name, '/') AND content <> ''
    AND coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false))
