SELECT sub_sys, load_day, * EXCLUDE (sub_sys, load_day) FROM discrete_archive
