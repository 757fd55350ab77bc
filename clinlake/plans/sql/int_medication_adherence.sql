SELECT * FROM adherence
