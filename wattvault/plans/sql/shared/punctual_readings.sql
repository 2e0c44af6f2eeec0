SELECT DISTINCT num_sign, time, mcs, data FROM analog_event
WHERE num_sign IS NOT NULL AND mcs IS NOT NULL AND isfinite(data)
  AND abs(floor(time / 86400) - (load_day - DATE '1970-01-01')) < 2
