SELECT * FROM discrete_merged
