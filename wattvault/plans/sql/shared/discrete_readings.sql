SELECT *, lag(data) OVER in_order AS old_data, lead(time) OVER in_order AS next_time
FROM (SELECT DISTINCT num_sign, time, mcs, data FROM discrete_archive
      WHERE num_sign IS NOT NULL AND mcs IS NOT NULL AND data IS NOT NULL)
WINDOW in_order AS (PARTITION BY num_sign ORDER BY time, mcs, data)
