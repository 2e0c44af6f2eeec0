WITH parts AS (
    SELECT num_sign, day, data,
           least(next_time, (day + 1) * 86400) - greatest(time, day * 86400) AS held, 0 AS entered
    FROM (SELECT *, unnest(generate_series(floor(time / 86400)::BIGINT,
                                           floor(next_time / 86400)::BIGINT)) AS day
          FROM discrete_readings)
    UNION ALL
    SELECT num_sign, floor(time / 86400)::BIGINT, data, 0, 1
    FROM discrete_readings WHERE data <> old_data
)
SELECT num_sign, DATE '1970-01-01' + day::INT AS reading_day, data,
       sum(held)::BIGINT AS held_seconds, sum(entered)::BIGINT AS entries
FROM parts GROUP BY ALL HAVING held_seconds > 0 OR entries > 0
