SELECT *, (epoch(load_day) + unnest(range(24)) * 3600)::INT AS time_page
FROM (SELECT DISTINCT sub_sys, load_day FROM discrete_state)
