SELECT sub_sys, num_sign, time, mcs, count(DISTINCT data) AS value_count, min(data) AS min_data,
       max(data) AS max_data, count(*) AS row_count, count(DISTINCT load_day) AS loads
FROM (FROM analog_event UNION ALL BY NAME FROM analog_state)
WHERE num_sign IS NOT NULL AND time IS NOT NULL AND mcs IS NOT NULL AND isfinite(data)
GROUP BY ALL HAVING value_count > 1
