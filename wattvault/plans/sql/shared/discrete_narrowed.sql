SELECT kind, sub_sys, load_day, time_page::INT AS time_page, time::INT AS time, mcs::INT AS mcs,
       num_sign, code::SMALLINT AS data, pr::SMALLINT AS pr, bstate::SMALLINT AS bstate,
       bsrc::SMALLINT AS bsrc, rtrim(kks_id_signal, ' ') AS kks_id_signal
FROM all_staged
WHERE family = 'discrete'
  AND coalesce(length(rtrim(kks_id_signal, ' ')), 0) <= 25
  AND least(time_page, time, mcs, 0) >= -2147483648
  AND greatest(time_page, time, mcs, 0) <= 2147483647
  AND least(code, pr, bstate, bsrc, 0) >= -32768 AND greatest(code, pr, bstate, bsrc, 0) <= 32767
