SELECT family, sub_sys, load_day, time, mcs, num_sign, data, code, bzone, isevnt, pr, bstate, bsrc,
       rtrim(kks_id_signal, ' ') AS signal_code,
       count(*) FILTER (kind = 'event') AS events,
       count(*) FILTER (kind = 'state') AS states
FROM all_staged GROUP BY ALL
