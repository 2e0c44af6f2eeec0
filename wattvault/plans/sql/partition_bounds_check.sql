SELECT family || '_' || kind AS source_table, sub_sys, load_day, num_sign, time, mcs,
       CASE WHEN time IS NULL THEN 'no_time' WHEN time < 1759276800 THEN 'too_early'
            ELSE 'too_late' END AS reason
FROM all_staged WHERE time IS NULL OR time < 1759276800 OR time >= 1767225599
