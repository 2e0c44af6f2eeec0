SELECT sub_sys, load_day, time, mcs, num_sign, data, pr, bstate, bsrc,
       rtrim(kks_id_signal, ' ') AS kks_id_signal
FROM discrete_event
UNION
SELECT sub_sys, load_day, time, mcs, num_sign, data, pr, bstate, bsrc, rtrim(kks_id_signal, ' ')
FROM discrete_state
