SELECT * FROM discrete_narrowed
