SELECT patient_id, first_name, last_name, birth_date, gender, city, state, postal_code FROM (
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
    AND coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false))) WHERE json_extract_string(e, '$.resource.resourceType') = 'Patient') WHERE k = 1
