SELECT kks_id_param, make_timestamp(hour * 1000000) AS hour_start, count(*) AS signals,
       avg(level) FILTER (dimension = 'А') AS current_a,
       avg(level) FILTER (dimension = 'кВ') AS voltage_kv,
       avg(level) FILTER (dimension = 'Гц') AS frequency_hz,
       avg(level) FILTER (dimension = 'МВт') AS active_mw,
       avg(level) FILTER (dimension = 'МВА') AS apparent_mva,
       avg(level) FILTER (dimension = 'МВАр') AS reactive_mvar
FROM hourly_means
JOIN signal_units USING (num_sign)
JOIN unit_ranges USING (dimension)
JOIN parameter_members USING (num_sign)
GROUP BY ALL
