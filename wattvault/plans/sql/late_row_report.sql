SELECT *, row_count / sum(row_count) OVER (PARTITION BY sub_sys, load_day) AS load_share
FROM (SELECT sub_sys, load_day,
             (load_day - make_timestamp(time::BIGINT * 1000000)::DATE)::INT AS days_late,
             count(*) AS row_count, count(DISTINCT num_sign) AS signals
      FROM all_archived GROUP BY ALL)
