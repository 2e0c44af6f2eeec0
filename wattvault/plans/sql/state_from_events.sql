SELECT num_sign, time_page, time, mcs, data, (time_page - time)::INT AS age_seconds
FROM (SELECT *, (floor(time / 150)::BIGINT + unnest(range(6))) * 150 AS time_page FROM analog_event
      WHERE num_sign IS NOT NULL AND mcs IS NOT NULL AND isfinite(data))
WHERE time_page - time BETWEEN 0 AND 599
QUALIFY row_number() OVER (PARTITION BY num_sign, time_page
                           ORDER BY time DESC, mcs DESC, data DESC) = 1
