WITH missing AS (
    SELECT family, sub_sys, load_day, time, mcs, num_sign, data, code, bzone, isevnt, pr, bstate,
           bsrc, signal_code
    FROM all_screened WHERE admitted
    EXCEPT
    SELECT family, sub_sys, load_day, time, mcs, num_sign, data, code, bzone, isevnt, pr, bstate,
           bsrc, rtrim(kks_id_signal, ' ')
    FROM all_archived
)
SELECT family, sub_sys, load_day, rows_loaded AS expected_rows, coalesce(absent, 0) AS missing_rows,
       rows_loaded > 0 AND absent IS NULL AS dropped
FROM load_outcomes
LEFT JOIN (SELECT family, sub_sys, load_day, count(*) AS absent FROM missing GROUP BY ALL)
    USING (family, sub_sys, load_day)
