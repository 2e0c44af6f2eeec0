SELECT sub_sys, load_day, time, mcs, num_sign, data, bzone, isevnt, bstate, bsrc,
       rtrim(kks_id_signal, ' ') AS kks_id_signal
FROM analog_event
UNION
SELECT sub_sys, load_day, time, mcs, num_sign, data, bzone, isevnt, bstate, bsrc,
       rtrim(kks_id_signal, ' ')
FROM analog_state
