SELECT * FROM med_cost
