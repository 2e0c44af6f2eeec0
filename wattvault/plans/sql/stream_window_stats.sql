SELECT num_sign, date_trunc('hour', make_timestamp(time::BIGINT * 1000000)) AS hour_start,
       count(*) AS readings, min(data) AS min_data, max(data) AS max_data,
       avg(data::DOUBLE) AS mean_data
FROM punctual_readings GROUP BY ALL
