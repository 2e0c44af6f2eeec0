SELECT num_sign, time, count(*) OVER last_hour AS readings,
       avg(data::DOUBLE) OVER last_hour AS mean_data,
       min(data) OVER last_hour AS min_data, max(data) OVER last_hour AS max_data
FROM analog_readings
WINDOW last_hour AS (PARTITION BY num_sign ORDER BY time::BIGINT RANGE 3599 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY num_sign, time) = 1
