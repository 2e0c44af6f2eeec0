SELECT line_id, load_day, CASE WHEN time % 5 = 0 THEN time END AS time_page,
       time, mcs, num_sign, data, bzone, isevnt, bstate, bsrc, kks_id_signal
FROM checked_lines WHERE sub_sys = 10 AND reason IS NULL
