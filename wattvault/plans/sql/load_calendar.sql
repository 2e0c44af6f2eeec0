SELECT sub_sys, load_day, coalesce(staged, 0) AS staged_rows, coalesce(stored, 0) AS archived_rows,
       CASE WHEN stored > 0 THEN 'archived' WHEN staged > 0 THEN 'staged' ELSE 'missing' END
           AS status
FROM (SELECT sub_sys,
             unnest(generate_series(DATE '2025-10-26', DATE '2026-01-01', INTERVAL 1 DAY))::DATE
                 AS load_day
      FROM grid_steps)
LEFT JOIN (SELECT sub_sys, load_day, count(*) AS staged FROM all_staged GROUP BY ALL)
    USING (sub_sys, load_day)
LEFT JOIN (SELECT sub_sys, load_day, count(*) AS stored FROM all_archived GROUP BY ALL)
    USING (sub_sys, load_day)
