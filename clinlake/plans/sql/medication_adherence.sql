SELECT * FROM adherence_summary ORDER BY segment_type, adherence_pct DESC
