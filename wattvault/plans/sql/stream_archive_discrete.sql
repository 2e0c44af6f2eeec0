SELECT * FROM discrete_admitted
