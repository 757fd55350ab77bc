SELECT * FROM med_cost WHERE prescription_rank <= 10 ORDER BY prescription_rank
