SELECT num_sign, time, make_timestamp(time::BIGINT * 1000000) AS time_normal, mcs, data
FROM analog_event
WHERE num_sign IS NOT NULL AND mcs IS NOT NULL AND isfinite(data)
  AND time_normal::DATE <= load_day + 1
QUALIFY row_number() OVER (PARTITION BY num_sign ORDER BY time DESC, mcs DESC, data DESC) = 1
