WITH loaded AS (
  SELECT 'patients' AS t, 'gender' AS c, _loaded_at, gender AS v FROM patients
  UNION ALL SELECT 'patients', 'state', _loaded_at, state FROM patients
  UNION ALL SELECT 'encounters', 'status', _loaded_at, status FROM encounters
  UNION ALL SELECT 'encounters', 'class', _loaded_at, class FROM encounters
  UNION ALL SELECT 'encounters', 'type', _loaded_at, "type" FROM encounters
  UNION ALL SELECT 'conditions', 'code', _loaded_at, code FROM conditions
  UNION ALL SELECT 'medications', 'medication_code', _loaded_at, medication_code FROM medications
  UNION ALL SELECT 'medications', 'status', _loaded_at, status FROM medications
  UNION ALL SELECT 'medication_dispenses', 'days_supply', _loaded_at, days_supply FROM medication_dispenses
  UNION ALL SELECT 'medication_dispenses', 'status', _loaded_at, status FROM medication_dispenses
  UNION ALL SELECT 'encounter_discharges', 'discharge_disposition', _loaded_at, discharge_disposition FROM encounter_discharges
  UNION ALL SELECT 'encounter_discharges', 'planned_admission', _loaded_at, planned_admission FROM encounter_discharges),
counts AS (SELECT t, c, CAST(date_trunc('month', _loaded_at) AS DATE) AS month, v, count(*) AS n FROM loaded GROUP BY ALL),
months AS (SELECT t, c, month, sum(n) AS total FROM counts GROUP BY ALL),
-- Every value of a column in every month, with its rows then and before.
mixes AS (
  SELECT m.t, m.c, m.month, m.total, x.v,
    coalesce(sum(n) FILTER (WHERE x.month = m.month), 0) AS now, coalesce(sum(n) FILTER (WHERE x.month < m.month), 0) AS old
  FROM months m JOIN counts x ON x.t = m.t AND x.c = m.c GROUP BY ALL),
sides AS (SELECT *, sum(old) OVER (PARTITION BY t, c, month) AS old_total FROM mixes)
SELECT t AS table_name, c AS column_name, month, CAST(max(total) AS BIGINT) AS rows,
  CAST(coalesce(sum(now) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
  count(*) FILTER (WHERE v IS NOT NULL AND now > 0 AND old = 0) AS new_values,
  CASE WHEN max(old_total) > 0 THEN sum(abs(now / total - old / old_total)) / 2 END AS shift
FROM sides GROUP BY t, c, month
