SELECT signal_indx, kks_id_signal, kks_id_param, sub_sys, dimension,
       coalesce(low, 10) AS low, coalesce(high, 20) AS high
FROM link_signals LEFT JOIN unit_ranges USING (dimension)
