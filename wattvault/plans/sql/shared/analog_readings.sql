SELECT DISTINCT num_sign, time, mcs, data FROM analog_archive
WHERE num_sign IS NOT NULL AND mcs IS NOT NULL AND isfinite(data)
