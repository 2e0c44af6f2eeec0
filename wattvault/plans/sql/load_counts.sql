SELECT family, sub_sys, load_day, sides.kind, count(s.kind) AS row_count,
       count(DISTINCT num_sign) AS signals, count(DISTINCT time) AS ticks,
       min(time) AS first_time, max(time) AS last_time
FROM (SELECT DISTINCT family, sub_sys, load_day, unnest(['event', 'state']) AS kind
      FROM all_staged) sides
LEFT JOIN all_staged s USING (family, sub_sys, load_day, kind)
GROUP BY ALL
