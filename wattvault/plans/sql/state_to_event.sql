SELECT sub_sys, load_day, * EXCLUDE (sub_sys, load_day, time_page) FROM discrete_state
