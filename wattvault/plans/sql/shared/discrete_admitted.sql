SELECT sub_sys, load_day, time::INT AS time, make_timestamp(time * 1000000) AS time_normal,
       mcs::INT AS mcs, num_sign, code::SMALLINT AS data, pr::SMALLINT AS pr,
       bstate::SMALLINT AS bstate, bsrc::SMALLINT AS bsrc, signal_code AS kks_id_signal
FROM all_screened WHERE family = 'discrete' AND admitted
