WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY num_sign ORDER BY time::BIGINT RANGE 59 PRECEDING) AS rate
    FROM discrete_readings WHERE data <> old_data
), days AS (
    SELECT make_timestamp(time::BIGINT * 1000000)::DATE AS reading_day, num_sign,
           max(rate) AS peak_rate, count(*) AS changes
    FROM rated GROUP BY ALL
)
SELECT reading_day,
       (row_number() OVER (PARTITION BY reading_day
                           ORDER BY peak_rate DESC, changes DESC, num_sign))::INT AS day_rank,
       num_sign, peak_rate, changes
FROM days WHERE peak_rate >= 5 QUALIFY day_rank <= 10
