SELECT encounter_id, anomaly, status, "start", "end" FROM (
  SELECT encounter_id, status, "start", "end", unnest(list_filter([
      CASE WHEN s_ts IS NULL THEN 'missing_start' END,
      CASE WHEN "end" IS NOT NULL AND e_ts IS NULL THEN 'bad_end' END,
      CASE WHEN "end" IS NULL THEN 'open' END,
      CASE WHEN d < 0 THEN 'end_before_start' END,
      CASE WHEN d > 43200 THEN 'long_stay' END], lambda x: x IS NOT NULL)) AS anomaly
  FROM (SELECT *, date_diff('day', CAST(s_ts AS DATE), CAST(e_ts AS DATE)) * 1440
          + (hour(e_ts) - hour(s_ts)) * 60 + (minute(e_ts) - minute(s_ts)) AS d
        FROM enc_parsed WHERE _cur))
