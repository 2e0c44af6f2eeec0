WITH points AS (
    SELECT num_sign, time::BIGINT AS t, avg(data::DOUBLE) AS v FROM analog_readings GROUP BY ALL
), spans AS (
    SELECT *, lead(t) OVER in_order AS next_t, lead(v) OVER in_order AS next_v
    FROM points WINDOW in_order AS (PARTITION BY num_sign ORDER BY t)
)
SELECT num_sign, t AS tick, v AS data, 0 AS span_seconds FROM points WHERE t % 3600 = 0
UNION ALL
SELECT num_sign, tick, v + (next_v - v) * (tick - t) / (next_t - t), (next_t - t)::INT
FROM (SELECT *, (floor(t / 3600)::BIGINT + unnest([1, 2])) * 3600 AS tick FROM spans)
WHERE next_t - t <= 7200 AND tick < next_t
