SELECT sub_sys, load_day, num_sign, time, kks_id_signal,
       CASE WHEN length(rtrim(kks_id_signal, ' ')) <= 25 THEN rpad(kks_id_signal, 25, ' ') END
           AS padded_code
FROM discrete_event
