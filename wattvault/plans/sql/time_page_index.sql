SELECT unnest([10, 80]) AS sub_sys, load_day, time AS time_page
FROM analog_event e WHERE e.sub_sys = 10 AND time % 5 = 0
UNION
SELECT sub_sys, load_day, (epoch(load_day) + unnest(range(24)) * 3600)::INT
FROM (SELECT DISTINCT sub_sys, load_day FROM discrete_state WHERE sub_sys IN (16, 85))
