SELECT * FROM med_cost ORDER BY prescription_rank
