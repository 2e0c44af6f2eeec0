SELECT time AS time_page, sub_sys, load_day, * EXCLUDE (sub_sys, load_day)
FROM analog_event WHERE time % 5 = 0
