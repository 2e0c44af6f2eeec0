SELECT sub_sys, load_day, epoch(load_day)::BIGINT AS first_second,
       epoch(load_day)::BIGINT + 86399 AS last_second, count(*) AS row_count,
       count(*) FILTER (floor(time / 86400) = load_day - DATE '1970-01-01') AS rows_within
FROM all_staged GROUP BY ALL
