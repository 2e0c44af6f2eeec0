WITH paused AS (
    SELECT *, time::BIGINT - lag(time) OVER (PARTITION BY num_sign ORDER BY time) AS pause
    FROM punctual_readings
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY num_sign ORDER BY time) AS burst
    FROM paused
)
SELECT num_sign, min(time) AS start_time, max(time) AS end_time, count(*) AS readings,
       min(data) AS min_data, max(data) AS max_data
FROM numbered GROUP BY num_sign, burst HAVING count(*) >= 5
