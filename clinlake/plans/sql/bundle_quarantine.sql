SELECT file_name, received_at, CAST(length(content) AS BIGINT) AS text_length
FROM fhir_bundles
WHERE suffix(file_name, '.json') AND NOT contains(file_name, '/') AND content <> ''
  AND NOT (coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false))
