SELECT sub_sys, load_day, count(*) FILTER (kind = 'event') AS event_rows,
       count(*) FILTER (kind = 'state') AS state_rows
FROM all_staged WHERE family = 'analog' GROUP BY ALL
