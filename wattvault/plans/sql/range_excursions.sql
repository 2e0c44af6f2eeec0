WITH sided AS (
    SELECT *, CASE WHEN data::DOUBLE > high THEN 'high' WHEN data::DOUBLE < low THEN 'low' END
                  AS side
    FROM analog_readings JOIN signal_units USING (num_sign) JOIN unit_ranges USING (dimension)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY num_sign ORDER BY time, mcs, data)
              - row_number() OVER (PARTITION BY num_sign, side ORDER BY time, mcs, data) AS island
    FROM sided
)
SELECT num_sign, side, min(time) AS start_time, first(mcs ORDER BY time, mcs) AS start_mcs,
       max(time) AS end_time, count(*) AS readings, if(side = 'high', max(data), min(data)) AS peak
FROM islands WHERE side IS NOT NULL GROUP BY num_sign, side, island
