SELECT num_sign, min(time) AS start_time, max(time) AS end_time, data, count(*) AS readings
FROM (SELECT *, row_number() OVER (PARTITION BY num_sign ORDER BY time, mcs, data)
                - row_number() OVER (PARTITION BY num_sign, data ORDER BY time, mcs) AS island
      FROM analog_readings)
GROUP BY num_sign, data, island
HAVING readings >= 10 AND end_time::BIGINT - start_time >= 21600
