SELECT DISTINCT unnest([10, 80]) AS sub_sys, load_day, time AS time_page
FROM analog_event e WHERE e.sub_sys = 10 AND time % 5 = 0
