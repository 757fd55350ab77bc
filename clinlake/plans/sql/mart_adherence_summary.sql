SELECT * FROM adherence_summary
