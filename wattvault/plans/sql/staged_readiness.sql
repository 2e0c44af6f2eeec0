SELECT sub_sys, load_day, staged_rows, coalesce(attempts, 0) AS attempts, last_outcome,
       coalesce(last_outcome = 'success', false) AS ready
FROM (SELECT sub_sys, load_day, count(*) AS staged_rows FROM all_staged GROUP BY ALL)
LEFT JOIN (FROM last_attempts WHERE task = 'stage') USING (sub_sys, load_day)
