SELECT family, num_sign, time, mcs, value AS data, 1761652800 - time::BIGINT AS age_seconds,
       dimension
FROM (SELECT *, coalesce(data, code)::FLOAT AS value FROM all_archived)
LEFT JOIN signal_units USING (num_sign)
WHERE num_sign IS NOT NULL AND mcs IS NOT NULL AND isfinite(value) AND time <= 1761652800
QUALIFY row_number() OVER (PARTITION BY family, num_sign
                           ORDER BY time DESC, mcs DESC, value DESC) = 1
