SELECT time_page, time, mcs, num_sign, data, bzone, isevnt, bstate, bsrc, kks_id_signal
FROM analog_state
