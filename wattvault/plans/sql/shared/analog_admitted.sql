SELECT sub_sys, load_day, time, make_timestamp(time::BIGINT * 1000000) AS time_normal,
       mcs, num_sign, data, bzone, isevnt, bstate, bsrc, kks_id_signal
FROM analog_merged
WHERE time >= 1759276800 AND time < 1767225599 AND coalesce(length(kks_id_signal), 0) <= 25
