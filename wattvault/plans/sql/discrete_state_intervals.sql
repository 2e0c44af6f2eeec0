WITH numbered AS (
    SELECT *, count(*) FILTER (data IS DISTINCT FROM old_data)
                  OVER (PARTITION BY num_sign ORDER BY time, mcs, data) AS run_no
    FROM discrete_readings
), spells AS (
    SELECT num_sign, run_no, data, min(time) AS start_time,
           first(mcs ORDER BY time, mcs) AS start_mcs, count(*) AS readings
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (readings), lead(start_time) OVER in_order AS end_time,
       lead(start_mcs) OVER in_order AS end_mcs, readings
FROM spells WINDOW in_order AS (PARTITION BY num_sign ORDER BY run_no)
