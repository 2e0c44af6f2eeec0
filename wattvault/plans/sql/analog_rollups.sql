SELECT num_sign, grain, date_trunc(grain, make_timestamp(time::BIGINT * 1000000)) AS period_start,
       count(*) AS readings, min(data) AS min_data, max(data) AS max_data,
       avg(data::DOUBLE) AS mean_data, stddev_samp(data::DOUBLE) AS stddev_data,
       first(data ORDER BY time, mcs, data) AS first_data,
       last(data ORDER BY time, mcs, data) AS last_data
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM analog_readings) GROUP BY ALL
