SELECT segment_type, segment_value, patients_in_group, adherent_count, adherence_pct, avg_active_rate_pct
FROM adherence_summary ORDER BY segment_type, adherence_pct DESC
