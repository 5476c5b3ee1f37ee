SELECT * FROM compensation
