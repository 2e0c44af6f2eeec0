WITH spans AS (
    SELECT num_sign, data::DOUBLE AS power, time::BIGINT AS since,
           least(lead(time) OVER (PARTITION BY num_sign ORDER BY time, mcs, data), since + 3600)
               AS until
    FROM analog_readings JOIN signal_units USING (num_sign) WHERE dimension = 'МВт'
), held AS (
    SELECT *, least(until, (day + 1) * 86400) - greatest(since, day * 86400) AS seconds
    FROM (SELECT *, floor(since / 86400)::BIGINT + unnest([0, 1]) AS day FROM spans)
)
SELECT num_sign, DATE '1970-01-01' + day::INT AS reading_day,
       sum(seconds)::BIGINT AS covered_seconds, sum(power * seconds) / 3600 AS energy_mwh,
       sum(power * seconds) / sum(seconds) AS mean_mw
FROM held WHERE seconds > 0 GROUP BY ALL
