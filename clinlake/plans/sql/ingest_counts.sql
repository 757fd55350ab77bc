SELECT outcome, CAST(count(*) AS BIGINT) AS files FROM (
  SELECT CASE WHEN NOT suffix(file_name, '.json') OR contains(file_name, '/') THEN 'skipped_name'
              WHEN content IS NULL OR content = '' THEN 'skipped_empty'
              WHEN NOT (coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false)) THEN 'quarantined'
              ELSE 'read' END AS outcome
  FROM fhir_bundles) GROUP BY outcome
