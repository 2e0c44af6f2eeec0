WITH windows AS (
    SELECT *, list(data::DOUBLE) OVER (PARTITION BY num_sign ORDER BY time, mcs, data
                                       ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS near
    FROM analog_readings
), centred AS (
    SELECT *, list_sort(near)[6] AS window_median FROM windows WHERE len(near) = 11
)
SELECT num_sign, time, mcs, data, window_median,
       list_sort([abs(x - window_median) FOR x IN near])[6] AS window_mad
FROM centred WHERE window_mad > 0 AND abs(data::DOUBLE - window_median) > 6 * window_mad
