SELECT * FROM discrete_narrowed
UNION ALL BY NAME
SELECT kind, sub_sys, load_day, num_sign,
       CASE WHEN time_page NOT BETWEEN -2147483648 AND 2147483647 THEN 'time_page'
            WHEN time NOT BETWEEN -2147483648 AND 2147483647 THEN 'time'
            WHEN mcs NOT BETWEEN -2147483648 AND 2147483647 THEN 'mcs'
            WHEN code NOT BETWEEN -32768 AND 32767 THEN 'data'
            WHEN pr NOT BETWEEN -32768 AND 32767 THEN 'pr'
            WHEN bstate NOT BETWEEN -32768 AND 32767 THEN 'bstate'
            WHEN bsrc NOT BETWEEN -32768 AND 32767 THEN 'bsrc'
            WHEN length(rtrim(kks_id_signal, ' ')) > 25 THEN 'kks_id_signal' END AS bad_column
FROM all_staged WHERE family = 'discrete' AND bad_column IS NOT NULL
