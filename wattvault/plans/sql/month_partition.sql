SELECT sub_sys, load_day, date_trunc('month', make_timestamp(time * 1000000))::DATE AS part_month,
       count(*) AS row_count
FROM all_screened WHERE family = 'analog' AND fits GROUP BY ALL
