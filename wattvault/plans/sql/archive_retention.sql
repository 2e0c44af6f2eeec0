SELECT family, sub_sys, load_day,
       CASE WHEN NOT bool_or(moved) THEN 'untouched' WHEN bool_and(moved) THEN 'expired'
            ELSE 'trimmed' END AS action,
       count(*) FILTER (NOT moved) AS rows_kept, count(*) FILTER (moved) AS rows_moved,
       min(time) FILTER (NOT moved) AS first_kept_time, max(time) FILTER (moved) AS last_moved_time
FROM (SELECT *, time < 1761091200 AS moved FROM all_archived) GROUP BY family, sub_sys, load_day
