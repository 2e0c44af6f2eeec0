SELECT concat_ws('_', 'data', sub_sys, year(load_day)) AS archive_table,
       year(make_timestamp(time * 1000000))::INT AS reading_year, count(*) AS row_count
FROM all_screened WHERE family = 'analog' AND fits GROUP BY ALL
