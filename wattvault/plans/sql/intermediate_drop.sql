SELECT sub_sys, load_day, count(*) AS row_count FROM discrete_admitted GROUP BY ALL
