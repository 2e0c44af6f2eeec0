SELECT line_id, load_day, time_page, time, mcs, num_sign, data, bzone, isevnt, bstate, bsrc,
       kks_id_signal
FROM checked_lines WHERE sub_sys = 80 AND reason IS NULL
