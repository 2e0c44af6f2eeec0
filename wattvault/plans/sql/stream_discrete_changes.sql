SELECT num_sign, time, mcs, data AS new_state, lag(data) OVER in_order AS old_state,
       time - lag(time) OVER in_order AS quiet_seconds
FROM (SELECT DISTINCT num_sign, time, mcs, data FROM discrete_event
      WHERE num_sign IS NOT NULL AND mcs IS NOT NULL AND data IS NOT NULL
        AND abs(floor(time / 86400) - (load_day - DATE '1970-01-01')) < 2)
WINDOW in_order AS (PARTITION BY num_sign ORDER BY time, mcs, data)
QUALIFY new_state <> old_state
