SELECT family, concat_ws('_', 'data', sub_sys, year(load_day)) AS archive_table,
       date_trunc('month', time_normal)::DATE AS part_month,
       count(*) AS row_count, count(DISTINCT load_day) AS loads,
       min(time_normal) AS first_normal, max(time_normal) AS last_normal
FROM (SELECT *, make_timestamp(time * 1000000) AS time_normal FROM all_screened WHERE fits)
GROUP BY ALL
