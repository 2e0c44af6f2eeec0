WITH scheduled AS (
    SELECT s.*, coalesce(last_outcome = 'success', false) AS ready
    FROM (SELECT sub_sys, family, DATE '2025-11-03' AS load_day FROM grid_steps) s
    LEFT JOIN (FROM last_attempts WHERE task = 'stage') USING (sub_sys, load_day)
)
SELECT sub_sys, load_day, if(ready, 'loaded', 'waiting') AS status,
       concat_ws('_', 'data', sub_sys, year(load_day)) AS archive_table,
       if(ready, coalesce(rows_loaded, 0), 0) AS rows_loaded,
       if(ready, coalesce(rows_rejected, 0), 0) AS rows_rejected
FROM scheduled LEFT JOIN load_outcomes USING (family, sub_sys, load_day)
