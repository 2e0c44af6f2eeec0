SELECT sub_sys, load_day,
       row_number() OVER (
           PARTITION BY sub_sys, load_day
           ORDER BY time NULLS FIRST, num_sign NULLS FIRST, mcs NULLS FIRST, data NULLS FIRST,
                    bzone NULLS FIRST, isevnt NULLS FIRST, bstate NULLS FIRST, bsrc NULLS FIRST,
                    kks_id_signal NULLS FIRST) - 1 AS row_pos,
       time AS time_page, time, mcs, num_sign, data, bzone, isevnt, bstate, bsrc, kks_id_signal
FROM analog_event QUALIFY row_pos % 5 = 0
