SELECT sub_sys, load_day, time, make_timestamp(time::BIGINT * 1000000) AS time_normal, mcs,
       num_sign, data, bzone, isevnt, bstate, bsrc, rtrim(kks_id_signal, ' ') AS kks_id_signal
FROM analog_event WHERE time IS NOT NULL AND coalesce(length(rtrim(kks_id_signal, ' ')), 0) <= 25
