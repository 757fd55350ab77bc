SELECT * FROM prevalence
