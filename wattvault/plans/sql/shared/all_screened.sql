SELECT *,
       time IS NOT NULL
           AND coalesce(length(signal_code), 0) <= 25
           AND least(time, mcs, 0) >= -2147483648 AND greatest(time, mcs, 0) <= 2147483647
           AND least(code, pr, bstate, bsrc, 0) >= -32768
           AND greatest(code, pr, bstate, bsrc, 0) <= 32767 AS fits,
       fits AND time >= 1759276800 AND time < 1767225599 AS admitted
FROM all_merged
