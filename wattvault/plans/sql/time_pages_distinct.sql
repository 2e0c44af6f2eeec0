SELECT DISTINCT sub_sys, load_day, time AS time_page FROM analog_event WHERE time % 5 = 0
