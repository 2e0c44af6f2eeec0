WITH pairs AS (
    SELECT sub_sys, num_sign FROM all_archived
    UNION
    SELECT sub_sys, signal_indx FROM link_signals WHERE sub_sys IN (10, 16, 80, 85)
), counted AS (
    SELECT sub_sys, num_sign, count(time) AS row_count, max(time) AS last_time
    FROM pairs LEFT JOIN all_archived USING (sub_sys, num_sign)
    WHERE num_sign IS NOT NULL GROUP BY ALL
)
SELECT sub_sys, num_sign,
       CASE WHEN row_count = 0 THEN 'silent'
            WHEN EXISTS (FROM link_signals l WHERE signal_indx = num_sign AND l.sub_sys = c.sub_sys)
                THEN 'reporting'
            WHEN EXISTS (FROM link_signals WHERE signal_indx = num_sign) THEN 'misfiled'
            ELSE 'unknown' END AS status,
       row_count, last_time
FROM counted c
