SELECT num_sign, floor(time / 3600)::BIGINT * 3600 AS hour, avg(data::DOUBLE) AS level
FROM analog_readings GROUP BY ALL
