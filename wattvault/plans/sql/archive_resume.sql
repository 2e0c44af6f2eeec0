SELECT sub_sys, load_day, if(rows_loaded IS NULL, 'no_staging', 'redone') AS action,
       coalesce(stored, 0) AS rows_before, coalesce(rows_loaded, stored, 0) AS rows_after
FROM last_attempts
JOIN grid_steps USING (sub_sys)
LEFT JOIN load_outcomes USING (family, sub_sys, load_day)
LEFT JOIN (SELECT family, sub_sys, load_day, count(*) AS stored FROM all_archived GROUP BY ALL)
    USING (family, sub_sys, load_day)
WHERE task = 'archive' AND last_outcome <> 'success'
