SELECT line_id, CASE WHEN sub_sys = 80 THEN 'state' ELSE 'event' END AS kind, sub_sys, load_day,
       time_page, time, mcs, num_sign, data, bzone, isevnt, bstate, bsrc, kks_id_signal
FROM checked_lines WHERE reason IS NULL
