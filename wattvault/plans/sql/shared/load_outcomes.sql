SELECT family, sub_sys, load_day,
       count(*) FILTER (admitted) AS rows_loaded,
       count(*) FILTER (NOT admitted) AS rows_rejected,
       (min(time) FILTER (admitted))::INT AS first_time,
       (max(time) FILTER (admitted))::INT AS last_time
FROM all_screened GROUP BY ALL
