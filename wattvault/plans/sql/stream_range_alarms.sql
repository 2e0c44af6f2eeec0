SELECT num_sign, time, mcs, new_zone,
       lag(new_zone, 1, 'normal') OVER (PARTITION BY num_sign ORDER BY time, mcs, data) AS old_zone,
       data
FROM (SELECT *, CASE WHEN data::DOUBLE > high THEN 'high' WHEN data::DOUBLE < low THEN 'low'
                     ELSE 'normal' END AS new_zone
      FROM punctual_readings JOIN signal_units USING (num_sign) JOIN unit_ranges USING (dimension))
QUALIFY new_zone <> old_zone
