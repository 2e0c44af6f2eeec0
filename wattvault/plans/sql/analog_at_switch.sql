SELECT s.num_sign AS switch_sign, s.time, s.mcs, s.data AS new_state, a.num_sign AS analog_sign,
       last(a.data ORDER BY a.time, a.mcs, a.data) FILTER ((a.time, a.mcs) <= (s.time, s.mcs))
           AS before_data,
       first(a.data ORDER BY a.time, a.mcs, a.data) FILTER ((a.time, a.mcs) > (s.time, s.mcs))
           AS after_data
FROM discrete_readings s
JOIN peer_links ON sign_a = s.num_sign
JOIN analog_readings a ON a.num_sign = sign_b AND abs(a.time::BIGINT - s.time) <= 3600
WHERE s.data <> s.old_data GROUP BY ALL
